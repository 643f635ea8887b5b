SELECT * EXCLUDE (origin) FROM round_checks_by_origin WHERE origin = 'submitted'
