-- The punches that end after they start, and at most a day after.
SELECT *, punch_in_datetime AS came, punch_out_datetime AS went
FROM stg_timesheets
WHERE went > came AND went <= came + INTERVAL 24 HOUR
