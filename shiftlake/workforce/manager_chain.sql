SELECT id AS client_employee_id, coalesce(max(ending), 'cycle') AS outcome,
    max(reached) FILTER (ending IS NOT NULL) AS top_employee_id,
    max(steps) FILTER (ending IS NOT NULL) AS depth
FROM reporting_walks
GROUP BY id
