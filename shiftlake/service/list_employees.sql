WITH matches AS (
    SELECT request_id,
        row_number() OVER (PARTITION BY request_id ORDER BY e.client_employee_id) AS row_no, e.*
    FROM dim_employees e
    JOIN valid_listings r
        ON (r.is_active IS NULL OR r.is_active = e.is_active)
        AND (department_pattern IS NULL OR lower(department_name) LIKE department_pattern ESCAPE '\')
        AND (search_pattern IS NULL
            OR lower(fullname) LIKE search_pattern ESCAPE '\'
            OR lower(work_email) LIKE search_pattern ESCAPE '\'
            OR lower(e.client_employee_id) LIKE search_pattern ESCAPE '\'
            OR lower(job_title) LIKE search_pattern ESCAPE '\')
    WHERE endpoint = 'employees'
)
SELECT r.request_id, coalesce(row_no, 0) AS row_no,
    (SELECT count(*) FROM matches c WHERE c.request_id = r.request_id) AS total,
    m.* EXCLUDE (request_id, row_no)
FROM valid_listings r
LEFT JOIN matches m ON m.request_id = r.request_id AND row_no BETWEEN first_row AND last_row
WHERE endpoint = 'employees'
