-- The employees whose latest spell has a start, and no end before it.
SELECT *, recent_hire_date AS began, coalesce(term_date, DATE '9999-12-31') AS ended
FROM dim_employees
WHERE began <= ended
