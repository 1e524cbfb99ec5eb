SELECT * EXCLUDE (preference) FROM employee_versions WHERE preference = 1
