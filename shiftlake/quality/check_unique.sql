SELECT *, count(*) AS row_count
FROM (
    SELECT 'stg_employees' AS table_name, 'client_employee_id' AS subject,
        client_employee_id AS repeated_value
    FROM stg_employees
    UNION ALL SELECT 'dim_employees', 'client_employee_id', client_employee_id FROM dim_employees
    UNION ALL SELECT 'dim_employees', 'work_email', work_email FROM dim_employees
)
WHERE repeated_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
