WITH RECURSIVE people AS (
    SELECT client_employee_id AS id, nullif(lower(trim(work_email, ' ')), '') AS email,
        regexp_replace(cell_phone, '[^0-9]', '', 'g') AS phone
    FROM stg_employees
    WHERE id <> ''
), links AS (
    SELECT a.id, b.id AS other FROM people a JOIN people b USING (email)
    UNION
    SELECT a.id, b.id FROM people a JOIN people b USING (phone)
    WHERE length(phone) >= 7 AND trim(phone, '0') <> ''
), reached AS (
    SELECT id, id AS other FROM people
    UNION
    SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT id AS client_employee_id, min(other) AS person_id, count(*) AS linked_ids
FROM reached
GROUP BY id
