SELECT department_name, isodow(hour)::INTEGER AS day_of_week, hour(hour)::INTEGER AS hour_of_day,
    count(*) AS pieces,
    sum(epoch_us(least(went, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(came, hour))) / 3.6e9
        AS staffed_hours
FROM (
    SELECT *, unnest(range(date_trunc('hour', came), went, INTERVAL 1 HOUR)) AS hour
    FROM plausible_punches
)
GROUP BY ALL
