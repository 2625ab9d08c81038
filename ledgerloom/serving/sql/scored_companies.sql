-- The health scores with each company's name and sector.
SELECT symbol, company_name, sector, overall_score, profitability_score, growth_score,
    leverage_score, cashflow_score, dividend_score, trend_score, health_label
FROM health_scores JOIN load_dim_company USING (symbol)
