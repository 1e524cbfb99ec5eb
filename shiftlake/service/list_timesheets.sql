WITH matches AS (
    SELECT request_id,
        row_number() OVER (
            PARTITION BY request_id
            ORDER BY punch_apply_date DESC, punch_in_datetime DESC, p.client_employee_id) AS row_no,
        p.*
    FROM stg_timesheets p
    JOIN valid_listings r
        ON coalesce(r.client_employee_id, '') IN ('', p.client_employee_id)
        AND (punch_apply_date >= start_date) IS NOT FALSE
        AND (punch_apply_date <= end_date) IS NOT FALSE
        AND (department_pattern IS NULL OR lower(department_name) LIKE department_pattern ESCAPE '\')
    WHERE endpoint = 'timesheets'
)
SELECT r.request_id, coalesce(row_no, 0) AS row_no,
    (SELECT count(*) FROM matches c WHERE c.request_id = r.request_id) AS total,
    m.* EXCLUDE (request_id, row_no)
FROM valid_listings r
LEFT JOIN matches m ON m.request_id = r.request_id AND row_no BETWEEN first_row AND last_row
WHERE endpoint = 'timesheets'
