-- The health scores with one row per company and dimension.
SELECT symbol, overall_score, unnest(range(6)) AS turn,
    unnest(['profitability', 'growth', 'leverage', 'cashflow', 'dividend', 'trend']) AS dimension,
    unnest([0.25, 0.2, 0.15, 0.2, 0.1, 0.1]) AS weight,
    unnest([profitability_score, growth_score, leverage_score, cashflow_score, dividend_score,
        trend_score])::DECIMAL(9, 2) AS score
FROM health_scores
