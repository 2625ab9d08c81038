WITH candidates AS (
    SELECT * FROM latest_metrics WHERE metric IN ('sales', 'net_profit', 'opm_percentage')
    UNION ALL SELECT symbol, 'roe_percentage', roe_percentage FROM listed_companies
)
SELECT metric, side,
    (row_number() OVER (PARTITION BY metric, side ORDER BY if(side = 'top', -v, v), symbol))::INT
        AS position,
    symbol, v AS metric_value
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM candidates WHERE v IS NOT NULL)
QUALIFY position <= 10
