-- Each typed punch with the reason, if any, why it cannot enter silver.
SELECT p.*,
    CASE
        WHEN NOT EXISTS (
            SELECT 1 FROM bronze_employees e WHERE e.client_employee_id = p.client_employee_id
        ) THEN 'unknown_employee'
        WHEN '' IN (coalesce(raw.punch_apply_date, ''), coalesce(raw.punch_in_datetime, ''),
                    coalesce(raw.punch_out_datetime, '')) THEN 'blank_punch'
        WHEN punch_apply_date IS NULL OR punch_in_datetime IS NULL OR punch_out_datetime IS NULL
            THEN 'unparsed_punch'
        WHEN hours_worked IS NULL AND regexp_full_match(raw.hours_worked, '\d+(\.\d+)?')
            OR scheduled_start_datetime IS NULL
                AND regexp_matches(raw.scheduled_start_datetime, '^\d{4}-\d\d-\d\d[ t]\d\d:\d\d:\d\d')
            OR scheduled_end_datetime IS NULL
                AND regexp_matches(raw.scheduled_end_datetime, '^\d{4}-\d\d-\d\d[ t]\d\d:\d\d:\d\d')
            THEN 'bad_value'
    END AS reason
FROM typed_punches p
