WITH sides AS (
    SELECT client_employee_id, 'in' AS side, punch_in_comment AS items,
        punch_in_datetime - scheduled_start_datetime > INTERVAL 5 MINUTE AS is_off
    FROM stg_timesheets
    UNION ALL
    SELECT client_employee_id, 'out', punch_out_comment,
        scheduled_end_datetime - punch_out_datetime > INTERVAL 5 MINUTE
    FROM stg_timesheets
)
SELECT side, reason, count(*) AS punches, count(DISTINCT client_employee_id) AS employees,
    count(*) FILTER (is_off) AS off_schedule
FROM (SELECT *, unnest(list_distinct([lower(trim(c, ' ')) FOR c IN items])) AS reason FROM sides)
WHERE reason <> ''
GROUP BY ALL
