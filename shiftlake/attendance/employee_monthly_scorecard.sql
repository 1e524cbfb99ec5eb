WITH months AS (
    SELECT client_employee_id, work_month, count(DISTINCT work_date) AS days_worked,
        count(DISTINCT work_date) FILTER (isodow(work_date) > 5) AS weekend_days,
        sum(worked)::DECIMAL(15, 2) AS hours, sum(late_arrival_count)::BIGINT AS late_arrivals,
        sum(early_departure_count)::BIGINT AS early_departures,
        sum(overtime_count)::BIGINT AS overtime_punches
    FROM dated_attendance GROUP BY ALL
)
SELECT m.*, m.hours::DOUBLE / m.days_worked AS hours_per_day,
    (m.hours - p.hours)::DECIMAL(15, 2) AS hours_change
FROM months m
LEFT JOIN months p
    ON p.client_employee_id = m.client_employee_id AND p.work_month + INTERVAL 1 MONTH = m.work_month
