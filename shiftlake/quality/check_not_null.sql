WITH nulls AS (
    SELECT 'stg_timesheets' AS table_name, client_employee_id AS id, punch_apply_date AS work_date,
        punch_in_datetime, department_name,
        COLUMNS(['client_employee_id', 'punch_apply_date', 'hours_worked']) IS NULL
    FROM stg_timesheets
    UNION ALL BY NAME
    SELECT 'stg_employees' AS table_name, client_employee_id AS id,
        COLUMNS(['client_employee_id']) IS NULL
    FROM stg_employees
    UNION ALL BY NAME
    SELECT 'dim_employees' AS table_name, client_employee_id AS id,
        COLUMNS(['client_employee_id', 'hire_date', 'recent_hire_date', 'tenure', 'is_active',
                 'is_rehired', 'is_early_attrition', 'loaded_at']) IS NULL
    FROM dim_employees
    UNION ALL BY NAME
    SELECT 'fact_attendance' AS table_name, client_employee_id AS id,
        CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS work_date, department_name,
        COLUMNS(* EXCLUDE (department_name, home_department_name, source_file)) IS NULL
    FROM fact_attendance
)
SELECT table_name, subject, id AS client_employee_id, work_date, punch_in_datetime, department_name
FROM (
    UNPIVOT nulls
    ON COLUMNS(* EXCLUDE (table_name, id, work_date, punch_in_datetime, department_name))
    INTO NAME subject VALUE is_null
)
WHERE is_null
