WITH coded AS (
    SELECT *, list_distinct([upper(trim(c, ' ')) FOR c IN pay_code IF trim(c, ' ') <> '']) AS codes
    FROM stg_timesheets
)
SELECT date_trunc('month', punch_apply_date)::DATE AS work_month, code, count(*) AS punches,
    count(DISTINCT client_employee_id) AS employees,
    coalesce(sum(hours_worked), 0)::DECIMAL(15, 2) AS hours
FROM (SELECT *, unnest(if(len(codes) > 0, codes, [NULL])) AS code FROM coded)
GROUP BY ALL
