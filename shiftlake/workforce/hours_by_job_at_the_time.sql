SELECT date_trunc('month', punch_apply_date)::DATE AS work_month, v.job_title,
    count(DISTINCT client_employee_id) AS employees, count(*) AS punches,
    coalesce(sum(hours_worked), 0)::DECIMAL(15, 2) AS hours,
    count(*) FILTER (v.job_title IS DISTINCT FROM latest.job_title) AS retitled_punches
FROM stg_timesheets
JOIN employee_history v USING (client_employee_id)
JOIN employee_history latest USING (client_employee_id)
WHERE latest.valid_to IS NULL
    AND (v.version_no = 1 OR v.valid_from <= punch_in_datetime)
    AND (v.valid_to IS NULL OR punch_in_datetime < v.valid_to)
GROUP BY ALL
