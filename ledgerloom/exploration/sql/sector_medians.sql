SELECT sector, metric, count(v) AS companies, median(v) AS median
FROM (
    SELECT symbol, sector,
        unnest(['opm_percentage', 'net_profit_margin_pct', 'sales', 'debt_to_equity']) AS metric
    FROM load_dim_company
) LEFT JOIN latest_metrics USING (symbol, metric)
GROUP BY ALL
