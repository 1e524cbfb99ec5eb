WITH active AS (
    SELECT client_employee_id, department_name, (
        SELECT max(punch_apply_date) FROM stg_timesheets p
        WHERE p.client_employee_id = e.client_employee_id AND punch_apply_date <= DATE '2026-02-02'
    ) AS last_punch_date
    FROM dim_employees e
    WHERE is_active AND client_employee_id IS NOT NULL
)
SELECT client_employee_id, department_name,
    if(last_punch_date IS NULL, 'never_clocked', 'idle') AS status, last_punch_date,
    (DATE '2026-02-02' - last_punch_date)::INTEGER AS idle_days
FROM active
WHERE last_punch_date IS NULL OR idle_days > 45
