SELECT * EXCLUDE (computed_on) FROM profitability_by_run
