-- The current balance sheet rows that have a fiscal year, numbered in time order.
SELECT * REPLACE (
    row_number() OVER (PARTITION BY symbol ORDER BY pos) AS pos,
    count(*) OVER (PARTITION BY symbol) AS n
)
FROM current_balance_sheet WHERE fiscal_year IS NOT NULL
