SELECT table_name, file_name, record_count AS recorded_rows, coalesce(n, 0) AS stored_rows,
    CASE WHEN ledger.file_name IS NULL THEN 'not_in_ledger'
         WHEN record_count = stored_rows THEN 'ok'
         WHEN stored_rows = 0 THEN 'no_rows'
         ELSE 'count_differs'
    END AS status
FROM processed_files ledger
FULL JOIN (
    SELECT 'bronze.employees' AS table_name, source_file AS file_name, count(*) AS n
    FROM bronze_employees GROUP BY ALL
    UNION ALL
    SELECT 'bronze.timesheets', source_file, count(*) FROM bronze_timesheets GROUP BY ALL
) USING (table_name, file_name)
