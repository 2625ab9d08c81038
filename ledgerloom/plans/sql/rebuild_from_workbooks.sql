-- with companies = extracted_companies
-- with profitandloss = extracted_profitandloss
-- with balancesheet = extracted_balancesheet
-- with cashflow = extracted_cashflow
-- with analysis = extracted_analysis
-- with stated_growth = refreshed_growth
SELECT symbol, sector, compounded_sales_growth_pct AS sales_cagr_3y,
    stock_price_cagr_pct AS stock_cagr_3y, growth_score, overall_score, health_label
FROM scored_companies LEFT JOIN stated_growth USING (symbol)
