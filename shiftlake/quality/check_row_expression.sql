WITH faults AS (
    SELECT 'dim_employees' AS table_name, client_employee_id,
        hire_date > recent_hire_date AS hire_order, term_date < recent_hire_date AS term_order
    FROM dim_employees
    UNION ALL BY NAME
    SELECT 'fact_attendance' AS table_name, client_employee_id, date_key, department_name,
        first_punch_in > last_punch_out AS punch_order,
        late_arrival_count > total_punches AS late_bound,
        early_departure_count > total_punches AS early_bound,
        overtime_count > total_punches AS overtime_bound
    FROM fact_attendance
)
SELECT table_name, subject, client_employee_id, date_key, department_name
FROM (
    UNPIVOT faults
    ON COLUMNS(* EXCLUDE (table_name, client_employee_id, date_key, department_name))
    INTO NAME subject VALUE is_broken
)
WHERE is_broken
