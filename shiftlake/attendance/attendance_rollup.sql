SELECT CASE GROUPING(organization_name, f.department_name, work_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'department' WHEN 3 THEN 'organization' ELSE 'total'
    END AS grain,
    organization_name, f.department_name, work_month, count(DISTINCT client_employee_id) AS employees,
    sum(total_punches)::BIGINT AS punches, sum(worked)::DECIMAL(15, 2) AS hours,
    sum(late_arrival_count)::BIGINT AS late_arrivals,
    sum(early_departure_count)::BIGINT AS early_departures,
    sum(overtime_count)::BIGINT AS overtime_punches, late_arrivals / punches AS late_rate
FROM dated_attendance f
JOIN dim_employees USING (client_employee_id)
GROUP BY ROLLUP (organization_name, f.department_name, work_month)
HAVING count(*) > 0
