-- Each raw employee row beside its typed form, and the columns that cannot be read.
WITH spelled AS (
    SELECT b AS raw, b.*,
        [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') AND t >= '0001' THEN try_cast(t AS DATE) END
         FOR t IN [job_start_date, dob, hire_date, recent_hire_date, term_date]] AS dates,
        [CASE WHEN t = '' THEN NULL
              WHEN t IN ('1', 'on') OR starts_with('true', t) OR starts_with('yes', t) THEN true
              WHEN t IN ('0', 'of', 'off') OR starts_with('false', t) OR starts_with('no', t) THEN false
         END FOR t IN [lower(trim(is_per_deim, ' ')), lower(trim(active_status, ' '))]] AS flags,
        CASE WHEN starts_with(lower(department_name), lower(department_id))
             THEN substr(department_name, length(department_id) + 1)
        END AS after_id
    FROM bronze_employees b
), typed AS (
    SELECT * EXCLUDE (dates, flags, after_id) REPLACE (
        dates[1] AS job_start_date, dates[2] AS dob, dates[3] AS hire_date,
        dates[4] AS recent_hire_date, dates[5] AS term_date,
        CAST(dates[4] + INTERVAL 1 YEAR AS DATE) AS anniversary_date,
        flags[1] AS is_per_deim, flags[2] AS active_status,
        trim(CASE WHEN regexp_matches(after_id, '^[[:space:]]*-')
                      THEN regexp_replace(after_id, '^[[:space:]]*-[[:space:]]*', '')
                  WHEN department_id IS NOT NULL THEN department_name
             END, ' ') AS department_name,
        CASE WHEN regexp_full_match(years_of_experience, ' *[+-]?\d+(\.\d+)? *')
             THEN try_cast(round(try_cast(years_of_experience AS DECIMAL(38, 20)), 1) AS DECIMAL(4, 1))
        END AS years_of_experience,
        CASE WHEN regexp_full_match(scheduled_weekly_hour, ' *[+-]?\d+ *')
             THEN try_cast(scheduled_weekly_hour AS INTEGER)
        END AS scheduled_weekly_hour)
    FROM spelled
)
SELECT *, concat_ws(',',
    CASE WHEN job_start_date IS NULL AND raw.job_start_date IS NOT NULL THEN 'job_start_date' END,
    CASE WHEN dob IS NULL AND raw.dob IS NOT NULL THEN 'dob' END,
    CASE WHEN hire_date IS NULL AND raw.hire_date IS NOT NULL THEN 'hire_date' END,
    CASE WHEN recent_hire_date IS NULL AND raw.recent_hire_date IS NOT NULL THEN 'recent_hire_date' END,
    CASE WHEN term_date IS NULL AND raw.term_date <> '' THEN 'term_date' END,
    CASE WHEN years_of_experience IS NULL AND raw.years_of_experience <> '' THEN 'years_of_experience' END,
    CASE WHEN is_per_deim IS NULL AND raw.is_per_deim <> '' THEN 'is_per_deim' END,
    CASE WHEN scheduled_weekly_hour IS NULL AND raw.scheduled_weekly_hour <> ''
         THEN 'scheduled_weekly_hour' END,
    CASE WHEN active_status IS NULL AND raw.active_status <> '' THEN 'active_status' END
) AS bad_columns
FROM typed
