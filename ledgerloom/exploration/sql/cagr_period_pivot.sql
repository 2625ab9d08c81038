SELECT symbol,
    max(compounded_sales_growth_pct::DOUBLE) FILTER (period = '10Y') AS sales_10y,
    max(compounded_sales_growth_pct::DOUBLE) FILTER (period = '5Y') AS sales_5y,
    max(compounded_sales_growth_pct::DOUBLE) FILTER (period = '3Y') AS sales_3y,
    max(compounded_sales_growth_pct::DOUBLE) FILTER (period = 'TTM') AS sales_ttm
FROM seller_figures
WHERE period IN ('10Y', '5Y', '3Y', 'TTM') AND compounded_sales_growth_pct IS NOT NULL
GROUP BY symbol
