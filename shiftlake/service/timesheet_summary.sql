SELECT client_employee_id, count(*) AS total_records,
    CAST(coalesce(sum(hours_worked), 0) AS DECIMAL(15, 2)) AS total_hours_worked,
    min(punch_apply_date) AS first_punch_date, max(punch_apply_date) AS last_punch_date,
    count(DISTINCT department_name) AS unique_departments
FROM stg_timesheets
GROUP BY ALL
