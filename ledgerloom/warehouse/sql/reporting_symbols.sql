-- Symbols with a dated row in any statement.
SELECT symbol, min(fiscal_year) AS first_fiscal_year, max(fiscal_year) AS last_fiscal_year
FROM (
    SELECT symbol, fiscal_year FROM dated_profit_loss
    UNION ALL SELECT symbol, fiscal_year FROM dated_balance_sheet
    UNION ALL SELECT symbol, fiscal_year FROM dated_cash_flow
)
GROUP BY symbol
