SELECT symbol, period, sales_cagr_pct AS compounded_sales_growth_pct,
    profit_cagr_pct AS compounded_profit_growth_pct, stock_price_cagr_pct, roe_pct, true AS computed
FROM sales_profit_cagr JOIN roe_by_period USING (symbol, period)
LEFT JOIN stock_returns USING (symbol, period)
UNION ALL
SELECT *, false FROM load_analysis ANTI JOIN sales_profit_cagr USING (symbol, period)
