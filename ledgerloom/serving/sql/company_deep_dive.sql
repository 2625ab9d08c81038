WITH filled AS (
    SELECT symbol, year_label, pos, n, coalesce(sales, 0) AS s, coalesce(net_profit, 0) AS p,
        lag(s) OVER in_time AS s0, lag(p) OVER in_time AS p0
    FROM current_profit_loss SEMI JOIN listed_companies USING (symbol)
    WINDOW in_time AS (PARTITION BY symbol ORDER BY pos)
), flows AS (
    SELECT symbol, year_label, coalesce(operating_activity, 0) AS cash FROM current_cash_flow
)
SELECT symbol, year_label, pos::INT AS position, pos > n - 7 AS recent, s::DOUBLE AS sales,
    p::DOUBLE AS net_profit,
    if(s0 > 0, round((100 * (s - s0) / s0)::DECIMAL(38, 9), 1)::DOUBLE, NULL) AS sales_growth_pct,
    if(p0 > 0, round((100 * (p - p0) / p0)::DECIMAL(38, 9), 1)::DOUBLE, NULL) AS profit_growth_pct,
    if(p = 0, 0 * cash, round((cash / p)::DECIMAL(38, 10), 2))::DOUBLE AS cash_conversion,
    '₹' || CASE WHEN abs(s) >= 100000 THEN round(s * 0.00001, 1) || ' L Cr'
                WHEN abs(s) >= 1000 THEN round(s * 0.001) || ' K'
                ELSE round(s) || ' Cr' END AS sales_display
FROM filled LEFT JOIN flows USING (symbol, year_label)
