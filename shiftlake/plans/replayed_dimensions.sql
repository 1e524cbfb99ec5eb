-- The dimension after applying, one at a time, all requests or only those of one kind (the scope).
WITH RECURSIVE scopes(scope) AS (VALUES ('all'), ('create'), ('patch'), ('delete')),
log AS (
    SELECT scope, c.*, CAST(requested_at AS DATE) AS today,
        CASE WHEN change_kind = 'patch' THEN coalesce(set_fields, []) ELSE [] END AS sent,
        row_number() OVER (
            PARTITION BY scope, client_employee_id ORDER BY requested_at, request_id) AS turn
    FROM employee_changes c
    JOIN validate_employee_changes v USING (request_id)
    JOIN scopes ON scope IN ('all', change_kind)
    WHERE v.is_valid
), edits AS (
    SELECT *, lag(turn, 1, 0) OVER (PARTITION BY scope, client_employee_id ORDER BY turn) AS previous_edit
    FROM log
    WHERE change_kind <> 'create'
), first_rows AS (
    SELECT scope, CAST(0 AS BIGINT) AS turn, d.* FROM dim_employees d, scopes
    UNION ALL
    SELECT scope, turn, client_employee_id, fullname, work_email, dob, years_of_experience, job_code,
        job_title, organization_name, department_name, manager_employee_id, job_start_date, hire_date,
        coalesce(recent_hire_date, hire_date) AS started, anniversary_date, scheduled_weekly_hour, NULL,
        CAST(floor((today - started) / 365) AS INTEGER), true, started <> hire_date, false,
        requested_at, 'api'
    FROM log ANTI JOIN dim_employees USING (client_employee_id)
    WHERE change_kind = 'create'
    QUALIFY row_number() OVER (PARTITION BY scope, client_employee_id ORDER BY turn) = 1
), states AS (
    SELECT * FROM first_rows
    UNION ALL
    SELECT s.scope, r.turn, s.client_employee_id,
        if('fullname' IN sent, r.fullname, s.fullname),
        if('work_email' IN sent, r.work_email, s.work_email),
        if('dob' IN sent, r.dob, s.dob),
        if('years_of_experience' IN sent, r.years_of_experience, s.years_of_experience),
        if('job_code' IN sent, r.job_code, s.job_code),
        if('job_title' IN sent, r.job_title, s.job_title),
        if('organization_name' IN sent, r.organization_name, s.organization_name),
        if('department_name' IN sent, r.department_name, s.department_name),
        if('manager_employee_id' IN sent, r.manager_employee_id, s.manager_employee_id),
        if('job_start_date' IN sent, r.job_start_date, s.job_start_date),
        hired, rehired,
        if('anniversary_date' IN sent, r.anniversary_date, s.anniversary_date),
        if('scheduled_weekly_hour' IN sent, r.scheduled_weekly_hour, s.scheduled_weekly_hour),
        ended,
        coalesce(CAST(floor((coalesce(ended, today) - since) / 365) AS INTEGER), s.tenure),
        change_kind = 'patch' AND if('is_active' IN sent, r.is_active, s.is_active),
        if('hire_date' IN sent OR 'recent_hire_date' IN sent,
           rehired IS NOT NULL AND rehired IS DISTINCT FROM hired, s.is_rehired),
        coalesce(ended - since < 180, s.is_early_attrition),
        r.requested_at, s.source_file
    FROM states s
    JOIN edits r ON r.scope = s.scope AND r.client_employee_id = s.client_employee_id
        AND r.previous_edit <= s.turn AND s.turn < r.turn,
    LATERAL (
        SELECT if('hire_date' IN sent, r.hire_date, s.hire_date) AS hired,
            if('recent_hire_date' IN sent, r.recent_hire_date, s.recent_hire_date) AS rehired,
            CASE WHEN change_kind = 'delete' THEN coalesce(s.term_date, today)
                 ELSE if('term_date' IN sent, r.term_date, s.term_date) END AS ended,
            CASE WHEN change_kind = 'delete' AND s.term_date IS NULL THEN rehired
                 WHEN 'term_date' IN sent OR 'recent_hire_date' IN sent THEN coalesce(rehired, hired)
            END AS since
    )
)
SELECT * EXCLUDE (turn) FROM states
QUALIFY row_number() OVER (PARTITION BY scope, client_employee_id ORDER BY turn DESC) = 1
