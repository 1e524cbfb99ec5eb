WITH RECURSIVE days AS (
    SELECT client_employee_id, work_date, sum(worked)::DECIMAL(15, 2) AS hours
    FROM dated_attendance GROUP BY ALL
), streaks AS (
    SELECT d.*, d.work_date AS first_work_date
    FROM days d
    ANTI JOIN days p ON p.client_employee_id = d.client_employee_id AND p.work_date = d.work_date - 1
    UNION ALL
    SELECT d.*, first_work_date
    FROM streaks s
    JOIN days d ON d.client_employee_id = s.client_employee_id AND d.work_date = s.work_date + 1
)
SELECT client_employee_id, first_work_date, max(work_date) AS last_work_date,
    count(*)::INTEGER AS streak_days, sum(hours)::DECIMAL(15, 2) AS hours
FROM streaks
GROUP BY ALL
HAVING count(*) >= 7
