SELECT symbol, year_label, metric, fiscal_year, z_score, direction, 'zscore' AS method,
    DATE '2025-04-01' AS flagged_at
FROM unusual_periods SEMI JOIN listed_companies USING (symbol)
