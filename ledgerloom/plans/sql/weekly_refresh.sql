SELECT symbol, sector, coalesce(n, 0) AS zscore_flags, last_flagged_year, sales_trend, profit_trend
FROM load_dim_company
LEFT JOIN (
    SELECT symbol, count(*) AS n, max(fiscal_year) AS last_flagged_year
    FROM zscore_anomalies GROUP BY symbol
) USING (symbol)
LEFT JOIN (
    SELECT symbol, max(trend) FILTER (metric = 'sales_trend') AS sales_trend,
        max(trend) FILTER (metric = 'profit_trend') AS profit_trend
    FROM trend_labels GROUP BY symbol
) USING (symbol)
