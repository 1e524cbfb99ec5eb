SELECT * EXCLUDE (scope) FROM replayed_dimensions WHERE scope = 'create'
