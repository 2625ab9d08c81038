SELECT * EXCLUDE (computed_on) FROM growth_by_run
