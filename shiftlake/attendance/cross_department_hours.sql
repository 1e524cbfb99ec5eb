WITH lent AS (
    SELECT work_month, home_department_name, department_name,
        count(DISTINCT client_employee_id) AS employees, sum(total_punches)::BIGINT AS punches,
        sum(worked)::DECIMAL(15, 2) AS hours
    FROM dated_attendance
    WHERE home_department_name <> department_name
    GROUP BY ALL
)
SELECT lent.*, hours::DOUBLE / nullif(all_hours, 0)::DOUBLE AS share_of_department
FROM lent
JOIN (SELECT work_month, department_name, sum(worked) AS all_hours FROM dated_attendance GROUP BY ALL)
    USING (work_month, department_name)
