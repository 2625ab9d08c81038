-- Least-squares lines through each symbol's last five fiscal years of sales and of profit.
WITH recent AS (
    SELECT * FROM dated_profit_loss
    QUALIFY fiscal_year >= max(fiscal_year) OVER (PARTITION BY symbol) - 4
), points AS (
    SELECT symbol, pos, unnest(['sales_trend', 'profit_trend']) AS metric,
        coalesce(unnest([sales, net_profit]), 0) AS y
    FROM recent
), lines AS (
    SELECT symbol, metric, regr_slope(y, pos) AS b, if(sum(y) = 0, 0, 100 * b / avg(y)) AS pct,
        if(min(y) = max(y), 0, regr_r2(y, pos)) AS explained
    FROM points GROUP BY symbol, metric HAVING count(*) >= 2
)
SELECT symbol, metric, round(b::DECIMAL(38, 7), 2)::DOUBLE AS slope,
    round(pct::DECIMAL(38, 10), 2)::DOUBLE AS slope_pct,
    round(explained::DECIMAL(38, 11), 3)::DOUBLE AS r2,
    CASE WHEN round(pct, 10) > 5 THEN 'UP' WHEN round(pct, 10) < -5 THEN 'DOWN' ELSE 'FLAT' END
        AS trend
FROM lines
