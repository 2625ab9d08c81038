SELECT symbol, year_label, fiscal_year, source_id, operating_activity, investing_activity,
    financing_activity, net_cash_flow, free_cash_flow
FROM current_cash_flow SEMI JOIN listed_companies USING (symbol)
