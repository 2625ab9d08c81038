-- arg_max skips rows whose value is null.
SELECT * EXCLUDE (first_fiscal_year)
FROM reporting_symbols
LEFT JOIN (
    SELECT symbol, arg_max(COLUMNS([
        'sales', 'operating_profit', 'net_profit', 'opm_percentage', 'eps', 'dividend_payout',
        'net_profit_margin_pct', 'interest_coverage'
    ]), pos)::DOUBLE AS "\0"
    FROM dated_profit_loss GROUP BY symbol
) USING (symbol)
LEFT JOIN (
    SELECT symbol, arg_max(COLUMNS([
        'borrowings', 'total_assets', 'debt_to_equity', 'equity_ratio'
    ]), pos)::DOUBLE AS "\0"
    FROM dated_balance_sheet GROUP BY symbol
) USING (symbol)
LEFT JOIN (
    SELECT symbol, arg_max(COLUMNS(['operating_activity', 'free_cash_flow']), pos)::DOUBLE AS "\0"
    FROM dated_cash_flow GROUP BY symbol
) USING (symbol)
