SELECT * EXCLUDE (computed_on) FROM leverage_by_run
