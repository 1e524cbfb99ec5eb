WITH lags AS (
    SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS load_month, punch_apply_date,
        CAST(CAST(loaded_at AS DATE) - punch_apply_date AS INTEGER) AS days
    FROM stg_timesheets
)
SELECT load_month, count(*) AS punches,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_lag,
    list(days ORDER BY days)[(19 * count(*) + 19) // 20] AS p95_lag,
    max(days) AS max_lag, count(*) FILTER (days > 30) AS over_30_days,
    count(DISTINCT date_trunc('month', punch_apply_date)) AS work_months
FROM lags
GROUP BY load_month
