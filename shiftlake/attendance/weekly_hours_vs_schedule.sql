SELECT client_employee_id, date_trunc('week', work_date)::DATE AS week_start,
    count(DISTINCT work_date) AS days_worked, sum(worked)::DECIMAL(15, 2) AS hours,
    scheduled_weekly_hour, (sum(worked) - scheduled_weekly_hour)::DECIMAL(15, 2) AS excess_hours
FROM dated_attendance
JOIN dim_employees USING (client_employee_id)
GROUP BY client_employee_id, week_start, scheduled_weekly_hour
