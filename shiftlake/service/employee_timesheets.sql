WITH matches AS (
    SELECT * EXCLUDE (endpoint), row_number() OVER (
        PARTITION BY request_id ORDER BY punch_apply_date DESC, punch_in_datetime DESC) AS row_no
    FROM requested_punches
    WHERE endpoint = 'timesheets'
), asked AS (
    SELECT request_id, coalesce(page_no, 1) AS page, coalesce(page_size, 50) AS size,
        CASE WHEN page < 1 OR size NOT BETWEEN 1 AND 100 THEN 'invalid'
             WHEN client_employee_id IN (SELECT client_employee_id FROM stg_timesheets) THEN 'ok'
             ELSE 'not_found'
        END AS status
    FROM lookup_requests
    WHERE endpoint = 'timesheets'
)
SELECT r.request_id, coalesce(row_no, 0) AS row_no, status,
    CASE WHEN status = 'ok' THEN (SELECT count(*) FROM matches c WHERE c.request_id = r.request_id)
    END AS total,
    m.* EXCLUDE (request_id, row_no)
FROM asked r
LEFT JOIN matches m ON m.request_id = r.request_id AND status = 'ok' AND ceil(row_no / size) = page
