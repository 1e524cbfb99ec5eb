SELECT organization_name, day AS calendar_date,
    count(*) FILTER (began <= day AND day < ended) AS headcount,
    coalesce(sum(scheduled_weekly_hour) FILTER (began <= day AND day < ended), 0)::BIGINT
        AS scheduled_hours
FROM employment_spells
JOIN calendar_days ON day <= DATE '2026-02-02'
GROUP BY ALL
