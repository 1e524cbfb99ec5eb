-- Each request for punches with every punch of its employee and date range.
SELECT request_id, endpoint, p.*
FROM lookup_requests r
JOIN stg_timesheets p ON p.client_employee_id = r.client_employee_id
WHERE endpoint IN ('timesheets', 'summary')
    AND (punch_apply_date >= start_date) IS NOT FALSE AND (punch_apply_date <= end_date) IS NOT FALSE
