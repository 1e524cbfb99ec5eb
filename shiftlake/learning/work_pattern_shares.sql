SELECT client_employee_id,
    count(*) FILTER (hour(punch_in_datetime) NOT BETWEEN 5 AND 17) / count(*) AS night_share,
    count(*) FILTER (isodow(punch_apply_date) > 5) / count(*) AS weekend_share,
    count(*) FILTER (punch_out_datetime >= punch_in_datetime + INTERVAL 10 HOUR) / count(*)
        AS long_share,
    count(*) FILTER (department_id <> home_department_id) / count(*) AS away_share
FROM stg_timesheets
GROUP BY client_employee_id
HAVING count(*) >= 20
