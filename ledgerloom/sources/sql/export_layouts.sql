-- The seven exports: their number of source columns and the tables that they are loaded into.
SELECT * FROM (VALUES
    ('companies', 12, 'dim_company'),
    ('profitandloss', 15, 'fact_profit_loss'),
    ('balancesheet', 13, 'fact_balance_sheet'),
    ('cashflow', 7, 'fact_cash_flow'),
    ('analysis', 6, 'fact_analysis'),
    ('prosandcons', 4, 'fact_pros_cons'),
    ('annual_reports', 4, 'fact_documents')
) AS layouts(table_name, width, loaded_into)
