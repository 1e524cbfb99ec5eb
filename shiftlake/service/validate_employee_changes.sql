WITH checked AS (
    SELECT request_id, change_kind = 'create' AS creates,
        CASE WHEN change_kind = 'patch' THEN set_fields END AS sent,
        concat_ws(',',
            CASE WHEN change_kind NOT IN ('create', 'patch', 'delete') THEN 'kind' END,
            CASE WHEN coalesce(client_employee_id, '') = ''
                OR creates AND length(client_employee_id) > 50 THEN 'id' END,
            CASE WHEN (creates OR 'fullname' IN sent) AND (fullname = '' OR length(fullname) > 200)
                OR creates AND fullname IS NULL THEN 'fullname' END,
            CASE WHEN creates AND hire_date IS NULL THEN 'hire_date' END,
            CASE WHEN (creates OR 'work_email' IN sent) AND (regexp_matches(work_email, '[[:space:]]')
                OR NOT regexp_full_match(work_email, '[^@]+@[^@.]+(\.[^@.]+)+')) THEN 'email' END,
            CASE WHEN (creates OR 'years_of_experience' IN sent)
                AND years_of_experience NOT BETWEEN 0 AND 99 THEN 'experience' END,
            CASE WHEN (creates OR 'scheduled_weekly_hour' IN sent)
                AND scheduled_weekly_hour NOT BETWEEN 0 AND 168 THEN 'hours' END
        ) AS reasons
    FROM employee_changes
)
SELECT request_id, reasons = '' AS is_valid, reasons FROM checked
