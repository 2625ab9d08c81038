WITH debts AS (
    SELECT symbol, coalesce(borrowings, 0)::DOUBLE AS debt, coalesce(debt_to_equity, 0) AS de
    FROM reporting_symbols SEMI JOIN listed_companies USING (symbol)
    LEFT JOIN (SELECT * FROM current_balance_sheet WHERE pos = n) USING (symbol)
), ranges(panel, place, low, high) AS (
    VALUES ('counts', 1, -1e99, 0.1), ('counts', 2, -1e99, 1), ('counts', 3, 2, 1e99),
        ('bins', 1, 0, 0.5), ('bins', 2, 0.5, 1), ('bins', 3, 1, 1.5), ('bins', 4, 1.5, 2),
        ('bins', 5, 2, 3), ('bins', 6, 3, 5), ('bins', 7, 5, 10), ('bins', 8, 10, 999)
), panels(panel, place, symbol, amount) AS (
    SELECT panel, place, NULL, count(symbol)
    FROM ranges LEFT JOIN debts ON de >= low AND de < high GROUP BY panel, place
    UNION ALL SELECT 'top_borrowers', row_number() OVER (ORDER BY -debt, symbol) AS r, symbol, debt
    FROM debts WHERE debt > 0 QUALIFY r <= 15
    UNION ALL SELECT 'lowest_de', row_number() OVER (ORDER BY de, symbol) AS r, symbol, de
    FROM debts WHERE de >= 0 QUALIFY r <= 12
    UNION ALL SELECT 'highest_de', row_number() OVER (ORDER BY -de, symbol) AS r, symbol, de
    FROM debts QUALIFY r <= 40
)
SELECT panel, place::INT AS position, symbol, amount FROM panels
