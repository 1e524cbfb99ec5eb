-- Each silver punch with the reason, if any, why the fact leaves it out.
SELECT p.*,
    CASE WHEN e.client_employee_id IS NULL THEN 'no_employee'
         WHEN year(punch_apply_date) NOT IN (2025, 2026) THEN 'outside_calendar'
    END AS reason
FROM stg_timesheets p
LEFT JOIN dim_employees e ON e.client_employee_id = p.client_employee_id
