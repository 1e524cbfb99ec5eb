WITH gaps AS (
    SELECT *, came > INTERVAL 60 MINUTE + max(went) OVER (
        PARTITION BY client_employee_id ORDER BY came
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS follows_gap
    FROM plausible_punches
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY client_employee_id ORDER BY came) AS shift
    FROM gaps
), shifts AS (
    SELECT client_employee_id, min(came) AS shift_start, max(went) AS shift_end, count(*) AS punches,
        coalesce(sum(hours_worked), 0)::DECIMAL(15, 2) AS hours
    FROM numbered
    GROUP BY client_employee_id, shift
)
SELECT *,
    (epoch_us(shift_start)
        - epoch_us(lag(shift_end) OVER (PARTITION BY client_employee_id ORDER BY shift_start))
    ) / 3.6e9 AS rest_hours,
    (rest_hours < 11) IS TRUE AS is_short_rest
FROM shifts
