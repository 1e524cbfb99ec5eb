SELECT organization_name, department_name, count(*) AS employees,
    count(*) FILTER (is_active) AS active_employees, count(*) FILTER (is_rehired) AS rehired_employees,
    avg(tenure::DOUBLE) FILTER (is_active) AS mean_tenure,
    median(tenure::DOUBLE) FILTER (is_active) AS median_tenure
FROM dim_employees
GROUP BY ALL
