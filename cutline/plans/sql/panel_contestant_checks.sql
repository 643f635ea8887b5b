SELECT * EXCLUDE (origin) FROM contestant_checks_by_origin WHERE origin = 'submitted'
