-- Each listed company's dated series, once for every period that it qualifies for.
WITH series AS (
    SELECT symbol, count(*) AS n, list(sales ORDER BY pos) AS sold,
        list(net_profit ORDER BY pos) AS earned
    FROM dated_profit_loss GROUP BY symbol
), windows AS (
    SELECT symbol, span || 'Y' AS period, least(span, n - 1)::INT AS years, n, earned,
        sold[n - years] AS s0, sold[n] AS s1, earned[n - years] AS p0, earned[n] AS p1
    FROM (SELECT *, unnest([10, 5, 3]) AS span FROM series WHERE n >= 2)
    UNION ALL
    SELECT symbol, 'TTM', 1, series.n, earned, sold[-1], sales, earned[-1], net_profit
    FROM current_profit_loss LEFT JOIN series USING (symbol) WHERE is_ttm
)
SELECT * FROM windows SEMI JOIN listed_companies USING (symbol)
