-- Each symbol's non-null operating margins, newest first.
SELECT symbol, list(opm_percentage ORDER BY pos DESC) AS m
FROM dated_profit_loss WHERE opm_percentage IS NOT NULL GROUP BY symbol
