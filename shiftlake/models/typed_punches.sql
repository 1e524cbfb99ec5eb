-- Each raw punch beside its typed form.
WITH spelled AS (
    SELECT b AS raw, b.*,
        [CASE WHEN regexp_full_match(
                  t, '\d{4}-\d\d-\d\d[ t]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:\d\d)?)?')
                  AND t NOT LIKE '0000%'
              THEN try_cast(t[1:10] || ' ' || regexp_extract(t[12:], '^.{8}(\.\d{1,6})?') AS TIMESTAMP)
         END FOR t IN [punch_in_datetime, punch_out_datetime,
                       scheduled_start_datetime, scheduled_end_datetime]] AS times,
        [CASE WHEN t = '' THEN [] ELSE regexp_split_to_array(t, '[[:space:]]*\|[[:space:]]*') END
         FOR t IN [nullif(pay_code, ''), nullif(punch_in_comment, '[NULL]'),
                   nullif(punch_out_comment, '[NULL]')]] AS lists
    FROM bronze_timesheets b
)
SELECT raw, client_employee_id,
    nullif(department_id, '') AS department_id,
    nullif(department_name, '') AS department_name,
    nullif(home_department_id, '') AS home_department_id,
    nullif(home_department_name, '') AS home_department_name,
    lists[1] AS pay_code, lists[2] AS punch_in_comment, lists[3] AS punch_out_comment,
    CASE WHEN regexp_full_match(hours_worked, '\d+(\.\d+)?')
         THEN try_cast(round(try_cast(hours_worked AS DECIMAL(38, 20)), 2) AS DECIMAL(5, 2))
    END AS hours_worked,
    CASE WHEN regexp_full_match(punch_apply_date, '\d{4}-\d\d-\d\d') AND punch_apply_date >= '0001'
         THEN try_cast(punch_apply_date AS DATE)
    END AS punch_apply_date,
    times[1] AS punch_in_datetime, times[2] AS punch_out_datetime,
    times[3] AS scheduled_start_datetime, times[4] AS scheduled_end_datetime,
    loaded_at, source_file
FROM spelled
