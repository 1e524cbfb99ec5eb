WITH numbers AS (
    SELECT 'dim_employees' AS table_name, client_employee_id,
        COLUMNS(['years_of_experience', 'scheduled_weekly_hour', 'tenure'])::DECIMAL(15, 2)
    FROM dim_employees
    UNION ALL BY NAME
    SELECT 'fact_attendance' AS table_name, client_employee_id, date_key, department_name,
        COLUMNS('^total_|_count$')::DECIMAL(15, 2)
    FROM fact_attendance
)
SELECT table_name, subject, client_employee_id, date_key, department_name, bad_value
FROM (
    UNPIVOT numbers
    ON COLUMNS(* EXCLUDE (table_name, client_employee_id, date_key, department_name))
    INTO NAME subject VALUE bad_value
)
WHERE bad_value < 0
    OR subject = 'scheduled_weekly_hour' AND bad_value > 168
    OR subject = 'total_punches' AND bad_value = 0
