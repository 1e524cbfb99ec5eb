WITH totals AS (
    SELECT department_name, client_employee_id, sum(total_punches)::BIGINT AS punches,
        sum(late_arrival_count)::BIGINT AS late_arrivals
    FROM fact_attendance GROUP BY ALL
)
SELECT t.department_name,
    (row_number() OVER (
        PARTITION BY t.department_name
        ORDER BY late_arrivals / punches DESC, punches DESC, client_employee_id))::INTEGER AS place,
    client_employee_id, fullname, job_title, punches, late_arrivals, late_arrivals / punches AS late_rate
FROM totals t
JOIN dim_employees USING (client_employee_id)
WHERE punches >= 20 AND late_arrivals >= 1
QUALIFY place <= 10
