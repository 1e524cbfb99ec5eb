-- The fact with real dates, and with null hours as 0.
SELECT *, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS work_date,
    CAST(date_trunc('month', work_date) AS DATE) AS work_month,
    coalesce(total_hours_worked, 0) AS worked
FROM fact_attendance
