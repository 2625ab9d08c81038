-- The latest balance sheet entry per symbol and period, numbered in time order.
SELECT *, row_number() OVER in_time AS pos, count(*) OVER (PARTITION BY symbol) AS n
FROM (
    SELECT * FROM clean_balance_sheet WHERE symbol IS NOT NULL AND year_label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, year_label ORDER BY source_id DESC) = 1
)
WINDOW in_time AS (PARTITION BY symbol ORDER BY sort_order, fiscal_year, year_label)
