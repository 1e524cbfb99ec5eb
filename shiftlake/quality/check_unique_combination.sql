SELECT client_employee_id, punch_apply_date, punch_in_datetime, count(*) AS row_count,
    count(DISTINCT source_file) AS file_count
FROM bronze_timesheets
GROUP BY ALL
HAVING count(*) > 1
