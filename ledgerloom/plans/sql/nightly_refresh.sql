SELECT symbol, sector,
    (SELECT count(*) FROM load_profit_loss WHERE symbol = c.symbol) AS profit_loss_rows,
    (SELECT count(*) FROM load_balance_sheet WHERE symbol = c.symbol) AS balance_sheet_rows,
    (SELECT count(*) FROM load_cash_flow WHERE symbol = c.symbol) AS cash_flow_rows,
    (SELECT count(*) FROM load_analysis WHERE symbol = c.symbol) AS analysis_rows,
    (SELECT count(*) FROM load_annual_reports WHERE symbol = c.symbol) AS report_rows,
    (SELECT count(*) FROM load_pros_cons WHERE symbol = c.symbol) AS manual_insights,
    (SELECT count(*) FROM score_insights WHERE symbol = c.symbol) AS ml_insights,
    overall_score, health_label
FROM load_dim_company AS c LEFT JOIN health_scores USING (symbol)
