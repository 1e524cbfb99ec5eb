WITH exports AS (
    SELECT client_employee_id, loaded_at,
        struct_pack(job_title, department_id, manager_employee_id, scheduled_weekly_hour, active_status)
            AS tracked
    FROM employee_versions
    WHERE client_employee_id IS NOT NULL
    QUALIFY preference = min(preference) OVER (PARTITION BY client_employee_id, loaded_at)
), changes AS (
    SELECT * FROM exports
    QUALIFY lag(tracked) OVER (PARTITION BY client_employee_id ORDER BY loaded_at) IS DISTINCT FROM tracked
)
SELECT client_employee_id, (row_number() OVER in_time)::INTEGER AS version_no,
    loaded_at AS valid_from, lead(loaded_at) OVER in_time AS valid_to, tracked.*
FROM changes
WINDOW in_time AS (PARTITION BY client_employee_id ORDER BY loaded_at)
