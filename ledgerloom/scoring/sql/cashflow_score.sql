SELECT * EXCLUDE (computed_on) FROM cashflow_by_run
