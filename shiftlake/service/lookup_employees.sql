SELECT request_id, e.client_employee_id IS NOT NULL AS is_found, e.*
FROM lookup_requests r
LEFT JOIN dim_employees e ON e.client_employee_id = r.client_employee_id
WHERE endpoint = 'employee'
