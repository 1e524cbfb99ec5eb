SELECT client_employee_id, concat_ws(' ', first_name, middle_name, last_name) AS fullname,
    work_email, dob, years_of_experience, job_code, job_title, organization_name, department_name,
    manager_employee_id, job_start_date, hire_date, recent_hire_date, anniversary_date,
    scheduled_weekly_hour, term_date,
    CAST(trunc((coalesce(term_date, DATE '2026-02-02') - recent_hire_date) / 365) AS INTEGER) AS tenure,
    active_status AS is_active,
    (hire_date = recent_hire_date) IS NOT TRUE AS is_rehired,
    (term_date - recent_hire_date < 180) IS TRUE AS is_early_attrition,
    loaded_at, source_file
FROM stg_employees
