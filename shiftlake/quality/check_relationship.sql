SELECT *, count(*) AS row_count
FROM (
    SELECT 'bronze_timesheets' AS table_name, 'client_employee_id' AS subject,
        client_employee_id AS missing_id
    FROM bronze_timesheets
    UNION ALL SELECT 'dim_employees', 'manager_employee_id', manager_employee_id FROM dim_employees
)
WHERE missing_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM stg_employees WHERE client_employee_id = missing_id)
GROUP BY ALL
