SELECT symbol, year_label, position, sales_growth_pct, profit_growth_pct,
    opm_percentage::DOUBLE AS opm_pct,
    round(net_profit_margin_pct::DECIMAL(38, 10), 2)::DOUBLE AS net_margin_pct,
    round(expense_ratio_pct::DECIMAL(38, 10), 2)::DOUBLE AS expense_ratio_pct
FROM company_deep_dive JOIN current_profit_loss USING (symbol, year_label)
