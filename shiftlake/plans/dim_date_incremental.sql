SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, day AS date_actual,
    rpad(dayname(day), 9, ' ') AS day_name, CAST(isodow(day) AS INTEGER) AS day_of_week,
    CAST(day(day) AS INTEGER) AS day_of_month, CAST(month(day) AS INTEGER) AS month_actual,
    rpad(monthname(day), 9, ' ') AS month_name, CAST(quarter(day) AS INTEGER) AS quarter,
    CAST(isoyear(day) AS INTEGER) AS year, isodow(day) > 5 AS is_weekend, false AS is_holiday,
    day(day + 1) = 1 AS is_last_day_of_month, year(day) NOT IN (2025, 2026) AS is_added
FROM (SELECT day FROM calendar_days UNION SELECT punch_apply_date FROM stg_timesheets)
