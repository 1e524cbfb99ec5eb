WITH served AS (
    SELECT fte_status, (term_date <= DATE '2026-02-02') IS TRUE AS has_left,
        (if(has_left, term_date, DATE '2026-02-02') - recent_hire_date)::INTEGER AS service_days
    FROM stg_employees
    WHERE recent_hire_date <= DATE '2026-02-02' AND (term_date < recent_hire_date) IS NOT TRUE
), steps AS (
    SELECT fte_status, service_days, (
        SELECT count(*) FROM served r
        WHERE r.fte_status IS NOT DISTINCT FROM s.fte_status AND r.service_days >= s.service_days
    ) AS at_risk, count(*) AS leavers
    FROM served s
    WHERE has_left
    GROUP BY fte_status, service_days
)
SELECT *, product(1 - leavers / at_risk) OVER (PARTITION BY fte_status ORDER BY service_days)
    AS retained_share
FROM steps
