SELECT symbol, year_label, flag_count, fiscal_year, sales::DOUBLE AS sales,
    net_profit::DOUBLE AS net_profit, coalesce(flagged, false) AS sales_flagged
FROM dated_profit_loss
JOIN (
    SELECT symbol, count(*) AS flag_count FROM unusual_periods
    GROUP BY symbol ORDER BY flag_count DESC, symbol LIMIT 8
) USING (symbol)
LEFT JOIN (
    SELECT symbol, year_label, true AS flagged FROM unusual_periods WHERE metric = 'sales'
) USING (symbol, year_label)
