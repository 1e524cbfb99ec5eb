-- The readable rows of each employee, numbered from the preferred one down.
SELECT * EXCLUDE (raw, bad_columns),
    row_number() OVER (
        PARTITION BY client_employee_id
        ORDER BY loaded_at DESC, source_file DESC, first_name DESC, middle_name DESC, last_name DESC,
            preferred_name DESC, job_code DESC, job_title DESC, job_start_date DESC,
            organization_id DESC, organization_name DESC, department_id DESC, department_name DESC,
            dob DESC, hire_date DESC, recent_hire_date DESC, term_date DESC,
            years_of_experience DESC, work_email DESC, address DESC, city DESC, state DESC, zip DESC,
            country DESC, manager_employee_id DESC, manager_employee_name DESC, fte_status DESC,
            is_per_deim DESC, cell_phone DESC, work_phone DESC, scheduled_weekly_hour DESC,
            active_status DESC, termination_reason DESC, clinical_level DESC
    ) AS preference
FROM typed_employees
WHERE bad_columns = ''
