SELECT organization_name, day AS month_start,
    count(*) FILTER (began < day AND ended >= day) AS opening,
    count(*) FILTER (date_trunc('month', began) = day) AS hires,
    count(*) FILTER (date_trunc('month', began) = day AND is_rehired) AS rehires,
    count(*) FILTER (date_trunc('month', ended) = day) AS leavers,
    count(*) FILTER (date_trunc('month', ended) = day AND is_early_attrition) AS early_leavers,
    opening + hires - leavers AS closing,
    leavers / nullif((opening + closing) / 2, 0) AS turnover_rate
FROM employment_spells
JOIN calendar_days ON day(day) = 1 AND day <= DATE '2026-01-01'
GROUP BY organization_name, day
