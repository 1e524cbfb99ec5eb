WITH instants AS (
    SELECT i.department_name, i.came, count(*) AS on_clock
    FROM (SELECT DISTINCT department_name, came, unnest([came::DATE, came::DATE - 1]) AS day
          FROM plausible_punches) i
    JOIN plausible_punches p
        ON p.department_name IS NOT DISTINCT FROM i.department_name AND p.came::DATE = i.day
        AND p.came <= i.came AND i.came < p.went
    GROUP BY ALL
)
SELECT department_name, date_trunc('month', came)::DATE AS clock_month, on_clock AS peak_punches,
    came AS peak_at
FROM instants
QUALIFY row_number() OVER (PARTITION BY department_name, clock_month ORDER BY on_clock DESC, came) = 1
