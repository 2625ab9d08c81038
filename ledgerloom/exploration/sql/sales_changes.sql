-- Sales growth against the row before, with gaps filled by the last known sales.
SELECT *, (10000 * (filled - previous)) / nullif(100 * previous, 0) AS growth_pct
FROM (
    SELECT symbol, year_label, filled,
        lag(filled) OVER (PARTITION BY symbol ORDER BY pos) AS previous
    FROM (
        SELECT *, arg_max(sales, pos) OVER (PARTITION BY symbol ORDER BY pos) AS filled
        FROM dated_profit_loss
    )
)
