WITH spans AS (
    SELECT department_name, min(work_date) AS first_day, max(work_date) AS last_day
    FROM dated_attendance GROUP BY ALL
), days AS (
    SELECT s.department_name, day AS work_date, isodow(day)::INTEGER AS day_of_week,
        isodow(day) > 5 AS is_weekend, count(date_key) AS employees,
        coalesce(sum(worked), 0)::DECIMAL(15, 2) AS hours,
        coalesce(sum(late_arrival_count), 0)::BIGINT AS late_arrivals
    FROM spans s
    JOIN calendar_days ON day BETWEEN first_day AND last_day
    LEFT JOIN dated_attendance f
        ON f.department_name IS NOT DISTINCT FROM s.department_name AND f.work_date = day
    GROUP BY s.department_name, day
)
SELECT d.*, w.hours AS hours_week_before
FROM days d
LEFT JOIN days w
    ON w.department_name IS NOT DISTINCT FROM d.department_name AND w.work_date = d.work_date - 7
