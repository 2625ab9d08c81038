SELECT entry AS id, c[2] AS company_id, c[3] AS year, c[4] AS equity_capital, c[5] AS reserves,
    c[6] AS borrowings, c[7] AS other_liabilities, c[8] AS total_liabilities, c[9] AS fixed_assets,
    c[10] AS cwip, c[11] AS investments, c[12] AS other_asset, c[13] AS total_assets,
    NULL AS received_at
FROM extracted_records WHERE table_name = 'balancesheet'
