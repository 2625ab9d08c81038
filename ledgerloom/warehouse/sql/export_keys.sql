-- The key of every raw row. In tables without periods, the period is empty text.
SELECT * REPLACE (if(symbol IN ('', 'NULL', 'Null', 'null', 'nan'), NULL, symbol) AS symbol),
    coalesce(symbol IN (SELECT symbol FROM listed_companies), false) AS listed
FROM (
    SELECT 'companies' AS table_name, row_id AS id, symbol, '' AS period FROM companies
    UNION ALL SELECT 'profitandloss', source_id, symbol, year_label FROM clean_profit_loss
    UNION ALL SELECT 'balancesheet', source_id, symbol, year_label FROM clean_balance_sheet
    UNION ALL SELECT 'cashflow', source_id, symbol, year_label FROM clean_cash_flow
    UNION ALL SELECT 'analysis', id, symbol, period FROM clean_analysis
    UNION ALL SELECT 'prosandcons', id, company_id, '' FROM prosandcons
    UNION ALL SELECT 'annual_reports', id, company_id, '' FROM annual_reports
)
