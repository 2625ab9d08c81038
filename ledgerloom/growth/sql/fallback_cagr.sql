WITH series AS (
    SELECT symbol, count(*) AS n, list(coalesce(sales, 0) ORDER BY pos) AS s,
        list(greatest(coalesce(net_profit, 0), 0.01) ORDER BY pos) AS p
    FROM current_profit_loss SEMI JOIN listed_companies USING (symbol)
    ANTI JOIN seller_figures USING (symbol)
    GROUP BY symbol HAVING count(*) >= 2
), windows AS (
    SELECT *, unnest(['10Y', '5Y', '3Y', 'TTM']) AS period,
        least(unnest([10, 5, 3, 1]), n - 1)::INT AS years
    FROM series
)
SELECT symbol, period, years,
    CASE WHEN s[n] > 0 AND s[n - years] > 0
        THEN round((100 * (pow(s[n] / s[n - years], 1 / years) - 1))::DECIMAL(38, 9), 1)::DOUBLE
    END AS sales_cagr_pct,
    round((100 * (pow(p[n] / p[n - years], 1 / years) - 1))::DECIMAL(38, 9), 1)::DOUBLE
        AS profit_cagr_pct
FROM windows
