-- The data seller's latest figures per symbol and period.
SELECT * EXCLUDE (id) FROM clean_analysis WHERE symbol IS NOT NULL AND period IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, period ORDER BY id DESC) = 1
