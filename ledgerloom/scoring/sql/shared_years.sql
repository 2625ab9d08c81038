-- Fiscal years that both profit and cash flow have, numbered from the last.
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fiscal_year DESC) AS back
FROM (
    SELECT symbol, fiscal_year, last(net_profit ORDER BY pos) AS profit
    FROM dated_profit_loss GROUP BY ALL
) JOIN (
    SELECT symbol, fiscal_year, last(operating_activity ORDER BY pos) AS cash
    FROM dated_cash_flow GROUP BY ALL
) USING (symbol, fiscal_year)
