WITH debts AS (
    SELECT symbol, list(borrowings ORDER BY pos DESC) AS d
    FROM dated_balance_sheet WHERE borrowings IS NOT NULL GROUP BY symbol
), findings(symbol, rule, confidence, text) AS (
    SELECT symbol, 'C1', 0.85, 'Sales grew by less than 10% a year over five years'
    FROM seller_figures WHERE period = '5Y' AND compounded_sales_growth_pct < 10
    UNION ALL SELECT symbol, 'C2', 0.9, 'Borrowings rose by more than half'
    FROM debts WHERE d[2] > 0 AND d[1] > 1.5 * d[2]
    UNION ALL SELECT symbol, 'C3', 0.85, 'Operating margin is sliding'
    FROM known_margins WHERE m[1] < m[2] AND m[2] < m[3]
    UNION ALL SELECT symbol, 'C4', 0.9, 'Debt is more than 1.5 times equity'
    FROM latest_snapshot WHERE debt_to_equity > 1.5
    UNION ALL SELECT symbol, 'C5', 0.8, 'Operating cash falls short of profit'
    FROM shared_years WHERE back = 1 AND profit > 0 AND cash < 0.7 * profit
    UNION ALL SELECT symbol, 'C6', 0.9, 'Operating profit covers interest less than twice'
    FROM latest_snapshot WHERE interest_coverage < 2
)
SELECT * REPLACE (confidence::DOUBLE AS confidence)
FROM findings SEMI JOIN listed_companies USING (symbol) SEMI JOIN reporting_symbols USING (symbol)
