-- Each employee with everyone at or above them, walking up one step at a time until a repeat.
WITH RECURSIVE people AS (
    SELECT client_employee_id AS id, nullif(manager_employee_id, '') AS manager
    FROM dim_employees
    WHERE id <> ''
), walks AS (
    SELECT id, id AS reached, manager, [id] AS path FROM people
    UNION ALL
    SELECT w.id, p.id, p.manager, list_append(path, p.id)
    FROM walks w
    JOIN people p ON p.id = w.manager
    WHERE NOT list_contains(path, p.id)
)
SELECT id, reached, (len(path) - 1)::INTEGER AS steps,
    CASE WHEN manager IS NULL THEN 'top'
         WHEN manager NOT IN (SELECT id FROM people) THEN 'missing_manager'
    END AS ending
FROM walks
