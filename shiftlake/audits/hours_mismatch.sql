WITH timed AS (
    SELECT *, epoch_us(punch_out_datetime) - epoch_us(punch_in_datetime) AS clocked,
        CAST(hours_worked * 100 AS BIGINT) * 36000000 - clocked AS excess
    FROM stg_timesheets
)
SELECT client_employee_id, punch_apply_date, punch_in_datetime, hours_worked,
    clocked / 3.6e9 AS clock_hours, excess / 3.6e9 AS excess_hours
FROM timed
WHERE abs(excess) > 2700000000
