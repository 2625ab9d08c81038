WITH metrics(metric) AS (
    VALUES ('sales'), ('net_profit'), ('opm_percentage'), ('net_profit_margin_pct'),
        ('interest_coverage'), ('debt_to_equity'), ('equity_ratio'), ('roe_percentage'),
        ('roce_percentage')
), known AS (
    SELECT * FROM (
        SELECT * FROM latest_metrics
        UNION ALL SELECT symbol, 'roe_percentage', roe_percentage FROM listed_companies
        UNION ALL SELECT symbol, 'roce_percentage', roce_percentage FROM listed_companies
    ) SEMI JOIN dated_profit_loss USING (symbol) WHERE v IS NOT NULL
), pairs AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, a.v AS x, b.v AS y
    FROM known AS a JOIN known AS b USING (symbol)
)
SELECT metric_a, metric_b, count(x) AS n,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (SELECT a.metric AS metric_a, b.metric AS metric_b FROM metrics AS a, metrics AS b)
LEFT JOIN pairs USING (metric_a, metric_b)
GROUP BY ALL
