WITH totals AS (
    SELECT symbol, list(total ORDER BY pos) AS totals
    FROM (
        SELECT *, sum(net_profit) OVER (PARTITION BY symbol ORDER BY pos) AS total
        FROM dated_profit_loss WHERE net_profit IS NOT NULL
    )
    GROUP BY symbol
), proxies AS (
    SELECT symbol, period, list_avg(totals[-years:]) AS equity,
        CASE WHEN n > years AND len(totals) >= years AND equity > 0
            THEN round((100 * list_avg(earned[-years:]) / equity)::DECIMAL(38, 10), 2) END AS proxy
    FROM growth_windows LEFT JOIN totals USING (symbol)
)
SELECT symbol, period, coalesce(proxy, roe_percentage)::DOUBLE AS roe_pct,
    if(proxy IS NULL, 'static', 'proxy') AS basis
FROM proxies JOIN listed_companies USING (symbol)
