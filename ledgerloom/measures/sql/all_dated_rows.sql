-- The dated rows of the three statements, stacked.
SELECT *, 'profit' AS statement FROM dated_profit_loss
UNION ALL BY NAME SELECT *, 'balance' AS statement FROM dated_balance_sheet
UNION ALL BY NAME SELECT *, 'cash' AS statement FROM dated_cash_flow
