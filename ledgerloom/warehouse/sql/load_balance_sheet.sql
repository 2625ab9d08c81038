SELECT symbol, year_label, fiscal_year, source_id, equity_capital, reserves, borrowings,
    other_liabilities, total_liabilities, fixed_assets, cwip, investments, other_asset,
    total_assets, debt_to_equity, equity_ratio
FROM current_balance_sheet SEMI JOIN listed_companies USING (symbol)
