SELECT r.request_id, client_employee_id, total_records IS NOT NULL AS is_found, s.* EXCLUDE (request_id)
FROM lookup_requests r
LEFT JOIN (
    SELECT request_id, count(*) AS total_records,
        CAST(coalesce(sum(hours_worked), 0) AS DECIMAL(15, 2)) AS total_hours_worked,
        min(punch_apply_date) AS first_punch_date, max(punch_apply_date) AS last_punch_date,
        count(DISTINCT department_name) AS unique_departments
    FROM requested_punches
    GROUP BY ALL
) s ON s.request_id = r.request_id
WHERE endpoint = 'summary'
