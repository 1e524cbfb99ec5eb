-- The whole state is worked out twice for every month of loading: as it begins and as it ends.
WITH instants AS (
    SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS load_month, months_on
    FROM punch_versions, (VALUES (0), (1)) sides(months_on)
), states AS (
    SELECT * FROM punch_versions JOIN instants ON loaded_at < load_month + to_months(months_on)
    QUALIFY preference = min(preference) OVER (
        PARTITION BY load_month, months_on, client_employee_id, punch_apply_date, punch_in_datetime)
), compared AS (
    SELECT client_employee_id, date_trunc('month', punch_apply_date)::DATE AS work_month,
        department_name, load_month,
        count(*) FILTER (months_on = 0) AS punches_before,
        count(*) FILTER (months_on = 1) AS punches_after,
        coalesce(sum(hours_worked) FILTER (months_on = 0), 0)::DECIMAL(15, 2) AS hours_before,
        coalesce(sum(hours_worked) FILTER (months_on = 1), 0)::DECIMAL(15, 2) AS hours_after
    FROM states
    GROUP BY ALL
)
SELECT *, (hours_after - hours_before)::DECIMAL(15, 2) AS hours_change
FROM compared
WHERE load_month > work_month AND (punches_before <> punches_after OR hours_before <> hours_after)
