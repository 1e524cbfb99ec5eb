SELECT * EXCLUDE (raw) FROM typed_punches
