SELECT * EXCLUDE (preference) FROM punch_versions WHERE preference = 1
