-- The valid versions of each punch, numbered from the preferred one down.
SELECT * EXCLUDE (raw, reason),
    row_number() OVER (
        PARTITION BY client_employee_id, punch_apply_date, punch_in_datetime
        ORDER BY loaded_at DESC, source_file DESC, department_id DESC, department_name DESC,
            home_department_id DESC, home_department_name DESC, pay_code DESC,
            punch_in_comment DESC, punch_out_comment DESC, hours_worked DESC,
            punch_out_datetime DESC, scheduled_start_datetime DESC, scheduled_end_datetime DESC
    ) AS preference
FROM judged_punches
WHERE reason IS NULL
