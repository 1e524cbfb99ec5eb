SELECT *, count(*) AS row_count
FROM (
    SELECT 'fte_status' AS subject, fte_status AS bad_value FROM bronze_employees
    WHERE fte_status NOT IN ('full_time', 'part_time', 'on_call')
    UNION ALL
    SELECT 'active_status', active_status FROM bronze_employees WHERE active_status NOT IN ('0', '1')
)
GROUP BY ALL
