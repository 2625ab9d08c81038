SELECT * EXCLUDE (computed_on) FROM dividend_by_run
