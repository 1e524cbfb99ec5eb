WITH oldest AS (
    SELECT * FROM punch_versions
    QUALIFY preference = count(*) OVER (
        PARTITION BY client_employee_id, punch_apply_date, punch_in_datetime)
)
SELECT client_employee_id, punch_apply_date, punch_in_datetime, a.preference AS versions,
    a.loaded_at AS first_loaded_at, z.loaded_at AS final_loaded_at,
    a.punch_out_datetime AS first_punch_out, z.punch_out_datetime AS final_punch_out,
    a.hours_worked AS first_hours, z.hours_worked AS final_hours,
    a.department_name AS first_department, z.department_name AS final_department,
    CAST(final_hours - first_hours AS DECIMAL(15, 2)) AS hours_change
FROM oldest a
JOIN stg_timesheets z USING (client_employee_id, punch_apply_date, punch_in_datetime)
WHERE first_punch_out <> final_punch_out OR first_hours IS DISTINCT FROM final_hours
    OR first_department IS DISTINCT FROM final_department
