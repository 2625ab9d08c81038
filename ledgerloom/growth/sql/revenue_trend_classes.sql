SELECT * EXCLUDE (metric) FROM recent_lines WHERE metric = 'sales_trend'
UNION ALL
SELECT DISTINCT symbol, 0, NULL, NULL, 'INSUFFICIENT_DATA'
FROM dated_profit_loss ANTI JOIN recent_lines USING (symbol)
