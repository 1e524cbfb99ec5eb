WITH ids AS (
    SELECT DISTINCT client_employee_id AS id FROM bronze_employees
), unknown AS (
    SELECT client_employee_id AS badge_id, count(*) AS punches
    FROM bronze_timesheets
    ANTI JOIN ids ON id = client_employee_id
    WHERE client_employee_id IS NOT NULL
    GROUP BY ALL
)
SELECT badge_id, punches, count(id) AS candidates,
    CASE WHEN count(id) = 1 THEN min(id) END AS likely_employee_id
FROM unknown
LEFT JOIN ids ON ltrim(trim(id, ' '), '0') = ltrim(trim(badge_id, ' '), '0')
    AND trim(id, ' ') <> '' AND trim(badge_id, ' ') <> ''
GROUP BY badge_id, punches
