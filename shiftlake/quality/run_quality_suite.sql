WITH rules AS (
    SELECT table_name, check_name, unnest(subjects) AS subject
    FROM (VALUES
        ('stg_timesheets', 'not_null', ['client_employee_id', 'punch_apply_date', 'hours_worked']),
        ('stg_timesheets', 'accepted_range', ['hours_worked']),
        ('stg_employees', 'not_null', ['client_employee_id']),
        ('stg_employees', 'unique', ['client_employee_id']),
        ('dim_employees', 'not_null', ['client_employee_id', 'hire_date', 'recent_hire_date',
            'tenure', 'is_active', 'is_rehired', 'is_early_attrition', 'loaded_at']),
        ('dim_employees', 'unique', ['client_employee_id', 'work_email']),
        ('dim_employees', 'accepted_values', ['is_active', 'is_rehired', 'is_early_attrition']),
        ('dim_employees', 'column_expression',
            ['years_of_experience', 'scheduled_weekly_hour', 'tenure']),
        ('dim_employees', 'row_expression', ['hire_order', 'term_order']),
        ('fact_attendance', 'not_null', ['client_employee_id', 'date_key', 'total_punches',
            'total_hours_worked', 'first_punch_in', 'last_punch_out', 'late_arrival_count',
            'early_departure_count', 'overtime_count', 'loaded_at']),
        ('fact_attendance', 'column_expression', ['total_punches', 'total_hours_worked',
            'late_arrival_count', 'early_departure_count', 'overtime_count']),
        ('fact_attendance', 'row_expression',
            ['punch_order', 'late_bound', 'early_bound', 'overtime_bound']),
        ('fact_attendance', 'relationship', ['client_employee_id', 'date_key']),
        ('fact_attendance', 'unique_combination', ['grain'])
    ) declared(table_name, check_name, subjects)
), failed AS (
    SELECT table_name, 'not_null' AS check_name, subject FROM check_not_null
    UNION ALL SELECT table_name, 'unique', subject FROM check_unique
    UNION ALL SELECT table_name, 'accepted_range', subject FROM check_accepted_range
    UNION ALL SELECT table_name, 'column_expression', subject FROM check_column_expression
    UNION ALL SELECT table_name, 'row_expression', subject FROM check_row_expression
    UNION ALL SELECT 'fact_attendance', 'relationship', 'client_employee_id'
        FROM fact_attendance ANTI JOIN dim_employees USING (client_employee_id)
    UNION ALL SELECT 'fact_attendance', 'relationship', 'date_key'
        FROM dated_attendance ANTI JOIN calendar_days ON day = work_date
    UNION ALL SELECT 'fact_attendance', 'unique_combination', 'grain'
        FROM fact_attendance GROUP BY client_employee_id, date_key, department_name HAVING count(*) > 1
)
SELECT table_name, check_name, subject, coalesce(n, 0) AS failures,
    CASE WHEN n IS NULL THEN 'pass'
         WHEN check_name = 'accepted_range' OR subject = 'hire_order' AND n <= 10 THEN 'warn'
         ELSE 'error'
    END AS status
FROM rules
LEFT JOIN (SELECT *, count(*) AS n FROM failed GROUP BY ALL) USING (table_name, check_name, subject)
