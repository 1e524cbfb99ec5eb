SELECT job_title, date_trunc('quarter', recent_hire_date)::DATE AS hire_quarter, count(*) AS hires,
    count(*) FILTER (is_early_attrition) AS early_leavers, early_leavers / hires AS early_attrition_rate
FROM dim_employees
WHERE DATE '2026-02-02' - recent_hire_date >= 180
GROUP BY job_title, hire_quarter
