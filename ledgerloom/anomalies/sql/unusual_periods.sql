-- The z-score flags of all symbols, listed or not.
WITH known AS (
    SELECT * FROM (
        SELECT symbol, year_label, fiscal_year, source_id, pos,
            unnest(['sales', 'net_profit', 'operating_profit']) AS metric,
            unnest([sales, net_profit, operating_profit]) AS v
        FROM dated_profit_loss
        UNION ALL SELECT symbol, year_label, fiscal_year, source_id, pos, 'borrowings', borrowings
        FROM dated_balance_sheet
    ) WHERE v IS NOT NULL
), scored AS (
    SELECT *, (v - avg(v) OVER series) / (stddev_samp(v) OVER series + 1e-9) AS z
    FROM known WINDOW series AS (PARTITION BY symbol, metric)
    QUALIFY count(*) OVER series >= 3 AND min(v) OVER series < max(v) OVER series
)
SELECT * EXCLUDE (v, z), round(z, 3) AS z_score, if(z > 0, 'spike', 'drop') AS direction
FROM scored WHERE abs(z) >= 2.5
