-- DuckDB counts edits in bytes, so each pair's characters are first mapped to single bytes.
WITH people AS (
    SELECT client_employee_id AS id, dob,
        lower(trim(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), ' ')) AS name,
        regexp_extract_all(name, '(?s).') AS letters
    FROM stg_employees
    WHERE id <> '' AND dob > DATE '1900-01-01' AND name <> ''
), pairs AS (
    SELECT a.id AS employee_a, b.id AS employee_b, dob, a.letters AS x, b.letters AS y,
        list_distinct(x || y) AS alphabet
    FROM people a
    JOIN people b USING (dob)
    WHERE a.id < b.id
), measured AS (
    SELECT employee_a, employee_b, dob, levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN y], ''))::INTEGER AS name_distance
    FROM pairs
)
SELECT * FROM measured WHERE name_distance <= 2
