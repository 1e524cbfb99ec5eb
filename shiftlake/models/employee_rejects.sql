SELECT raw.*, bad_columns FROM typed_employees WHERE bad_columns <> ''
