-- The latest values with one row per symbol and metric, nulls left out.
UNPIVOT (SELECT * EXCLUDE (last_fiscal_year) FROM latest_snapshot)
ON COLUMNS(* EXCLUDE (symbol)) INTO NAME metric VALUE v
