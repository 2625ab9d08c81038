SELECT entry AS id, c[2] AS company_id, c[3] AS year, c[4] AS sales, c[5] AS expenses,
    c[6] AS operating_profit, c[7] AS opm_percentage, c[8] AS other_income, c[9] AS interest,
    c[10] AS depreciation, c[11] AS profit_before_tax, c[12] AS tax_percentage, c[13] AS net_profit,
    c[14] AS eps, c[15] AS dividend_payout, NULL AS received_at
FROM extracted_records WHERE table_name = 'profitandloss'
