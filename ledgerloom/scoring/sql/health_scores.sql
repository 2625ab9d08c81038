WITH dimensions AS (
    SELECT symbol, computed_on, coalesce(COLUMNS('.*_score'), 50) AS "\0"
    FROM reporting_symbols SEMI JOIN listed_companies USING (symbol)
    JOIN scoring_runs ON first_fiscal_year <= through_year
    LEFT JOIN profitability_by_run USING (symbol, computed_on)
    LEFT JOIN growth_by_run USING (symbol, computed_on)
    LEFT JOIN leverage_by_run USING (symbol, computed_on)
    LEFT JOIN cashflow_by_run USING (symbol, computed_on)
    LEFT JOIN dividend_by_run USING (symbol, computed_on)
    LEFT JOIN trend_by_run USING (symbol, computed_on)
)
SELECT *,
    round((0.25 * profitability_score + 0.2 * growth_score + 0.15 * leverage_score
        + 0.2 * cashflow_score + 0.1 * dividend_score + 0.1 * trend_score)::DECIMAL(18, 8), 2)
        ::DOUBLE AS overall_score,
    CASE WHEN overall_score >= 85 THEN 'EXCELLENT' WHEN overall_score >= 70 THEN 'GOOD'
         WHEN overall_score >= 50 THEN 'AVERAGE' WHEN overall_score >= 35 THEN 'WEAK'
         ELSE 'POOR' END AS health_label
FROM dimensions
