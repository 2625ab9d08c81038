SELECT symbol, year_label, fiscal_year, source_id, sales, expenses, operating_profit,
    opm_percentage AS opm_pct, other_income, interest, depreciation, profit_before_tax,
    tax_percentage AS tax_pct, net_profit, eps, dividend_payout AS dividend_payout_pct,
    net_profit_margin_pct, expense_ratio_pct, interest_coverage
FROM current_profit_loss SEMI JOIN listed_companies USING (symbol)
