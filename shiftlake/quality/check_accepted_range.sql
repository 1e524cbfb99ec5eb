SELECT 'stg_timesheets' AS table_name, 'hours_worked' AS subject, 'warn' AS severity,
    client_employee_id, punch_apply_date, punch_in_datetime, hours_worked, source_file
FROM stg_timesheets
WHERE hours_worked < 0 OR hours_worked > 24
