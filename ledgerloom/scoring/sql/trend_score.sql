SELECT * EXCLUDE (computed_on) FROM trend_by_run
