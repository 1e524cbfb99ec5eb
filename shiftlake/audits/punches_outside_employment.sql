SELECT client_employee_id,
    CASE WHEN punch_apply_date > term_date THEN 'after_termination' ELSE 'before_hire' END AS finding,
    count(*) AS punches, CAST(coalesce(sum(hours_worked), 0) AS DECIMAL(15, 2)) AS hours,
    min(punch_apply_date) AS first_work_date, max(punch_apply_date) AS last_work_date
FROM stg_timesheets
JOIN dim_employees USING (client_employee_id)
WHERE punch_apply_date > term_date OR punch_apply_date < least(hire_date, recent_hire_date)
GROUP BY ALL
