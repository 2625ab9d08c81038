SELECT symbol, year_label, growth_pct
FROM sales_changes WHERE growth_pct > -100 AND growth_pct < 200
