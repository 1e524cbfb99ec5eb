WITH log AS (
    SELECT * FROM employee_changes JOIN validate_employee_changes USING (request_id)
), seen AS (
    SELECT *,
        EXISTS (SELECT 1 FROM dim_employees d WHERE d.client_employee_id = r.client_employee_id)
        OR EXISTS (
            SELECT 1 FROM log c
            WHERE c.is_valid AND c.change_kind = 'create' AND c.client_employee_id = r.client_employee_id
                AND (c.requested_at, c.request_id) < (r.requested_at, r.request_id)
        ) AS id_exists
    FROM log r
)
SELECT request_id, change_kind, client_employee_id,
    CASE WHEN NOT is_valid THEN 'invalid'
         WHEN change_kind = 'create' AND id_exists THEN 'already_exists'
         WHEN change_kind <> 'create' AND NOT id_exists THEN 'not_found'
         ELSE 'applied'
    END AS outcome
FROM seen
