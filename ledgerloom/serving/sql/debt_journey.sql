SELECT symbol, year_label, pos::INT AS position, coalesce(borrowings, 0)::DOUBLE AS borrowings,
    coalesce(reserves, 0)::DOUBLE AS reserves, equity::DOUBLE AS net_worth,
    coalesce(debt_to_equity, 0) AS debt_to_equity,
    CASE WHEN coalesce(borrowings, 0) = 0 THEN 'Debt Free'
         WHEN debt_to_equity >= 1 THEN 'High leverage' ELSE 'Low leverage' END AS leverage_class,
    financing_activity
FROM current_balance_sheet SEMI JOIN listed_companies USING (symbol)
LEFT JOIN (
    SELECT symbol, year_label, coalesce(financing_activity, 0)::DOUBLE AS financing_activity
    FROM current_cash_flow
) USING (symbol, year_label)
