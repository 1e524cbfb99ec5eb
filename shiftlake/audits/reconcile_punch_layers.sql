SELECT source_file, count(*) AS bronze_rows,
    count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'no_employee') AS no_employee,
    count(*) FILTER (fate = 'outside_calendar') AS outside_calendar,
    count(*) FILTER (fate IS NULL) AS in_fact,
    CAST(coalesce(sum(hours_worked) FILTER (fate IS NULL), 0) AS DECIMAL(15, 2)) AS fact_hours
FROM (
    SELECT source_file, reason AS fate, hours_worked FROM placed_punches
    UNION ALL SELECT source_file, 'superseded', NULL FROM punch_versions WHERE preference > 1
    UNION ALL SELECT source_file, 'rejected', NULL FROM judged_punches WHERE reason IS NOT NULL
)
GROUP BY ALL
