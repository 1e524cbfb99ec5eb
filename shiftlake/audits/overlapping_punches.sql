SELECT *, (epoch_us(least(punch_out_datetime, busy_until)) - epoch_us(punch_in_datetime)) / 1e6
    AS overlap_seconds
FROM (
    SELECT client_employee_id, punch_apply_date, punch_in_datetime, punch_out_datetime,
        max(punch_out_datetime) OVER (
            PARTITION BY client_employee_id ORDER BY punch_in_datetime, punch_apply_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM stg_timesheets
    WHERE punch_out_datetime > punch_in_datetime
)
WHERE punch_in_datetime < busy_until
