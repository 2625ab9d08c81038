SELECT entry AS id, c[2] AS company_id, c[3] AS year, c[4] AS operating_activity,
    c[5] AS investing_activity, c[6] AS financing_activity, c[7] AS net_cash_flow,
    NULL AS received_at
FROM extracted_records WHERE table_name = 'cashflow'
