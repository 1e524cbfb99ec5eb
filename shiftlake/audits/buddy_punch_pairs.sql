SELECT a.client_employee_id AS employee_a, b.client_employee_id AS employee_b,
    count(DISTINCT punch_apply_date) AS shared_days,
    min(punch_apply_date) AS first_work_date, max(punch_apply_date) AS last_work_date
FROM stg_timesheets a
JOIN stg_timesheets b USING (department_id, punch_apply_date)
WHERE a.client_employee_id < b.client_employee_id
    AND abs(epoch_us(a.punch_in_datetime) - epoch_us(b.punch_in_datetime)) <= 10000000
    AND abs(epoch_us(a.punch_out_datetime) - epoch_us(b.punch_out_datetime)) <= 10000000
GROUP BY ALL
HAVING shared_days >= 10
