SELECT reached AS manager_employee_id, count(DISTINCT id) FILTER (steps = 1) AS direct_reports,
    count(DISTINCT id) AS team_size, count(DISTINCT id) FILTER (is_active) AS active_team_size,
    coalesce(sum(total_punches), 0)::BIGINT AS punches,
    coalesce(sum(total_hours_worked), 0)::DECIMAL(15, 2) AS hours,
    coalesce(sum(late_arrival_count), 0)::BIGINT AS late_arrivals,
    coalesce(sum(overtime_count), 0)::BIGINT AS overtime_punches
FROM reporting_walks
JOIN manager_chain c ON c.client_employee_id = id
JOIN dim_employees e ON e.client_employee_id = id
LEFT JOIN fact_attendance f ON f.client_employee_id = id
WHERE steps > 0 AND outcome <> 'cycle'
GROUP BY reached
