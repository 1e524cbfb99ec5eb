WITH days AS (
    SELECT client_employee_id, work_date, sum(worked)::DECIMAL(15, 2) AS day_hours
    FROM dated_attendance GROUP BY ALL
)
SELECT d.client_employee_id, d.work_date, d.day_hours,
    (sum(p.day_hours) FILTER (d.work_date - p.work_date < 7))::DECIMAL(15, 2) AS hours_7d,
    sum(p.day_hours)::DECIMAL(15, 2) AS hours_28d, count(*) AS days_28d,
    hours_28d::DOUBLE / days_28d AS average_28d
FROM days d
JOIN days p
    ON p.client_employee_id = d.client_employee_id AND d.work_date - p.work_date BETWEEN 0 AND 27
GROUP BY d.client_employee_id, d.work_date, d.day_hours
