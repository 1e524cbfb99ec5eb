WITH offsets AS (
    SELECT *,
        epoch_us(punch_in_datetime) - epoch_us(scheduled_start_datetime) AS in_offset,
        epoch_us(punch_out_datetime) - epoch_us(scheduled_end_datetime) AS out_offset
    FROM placed_punches
    WHERE reason IS NULL
)
SELECT client_employee_id, CAST(strftime(punch_apply_date, '%Y%m%d') AS INTEGER) AS date_key,
    department_name, max(home_department_name) AS home_department_name,
    count(*) AS total_punches, CAST(sum(hours_worked) AS DECIMAL(15, 2)) AS total_hours_worked,
    min(punch_in_datetime) AS first_punch_in, max(punch_out_datetime) AS last_punch_out,
    count(*) FILTER (in_offset > 300000000) AS late_arrival_count,
    count(*) FILTER (out_offset < -300000000) AS early_departure_count,
    count(*) FILTER (out_offset - in_offset > 300000000) AS overtime_count,
    max(loaded_at) AS loaded_at, max(source_file) AS source_file
FROM offsets
GROUP BY ALL
