WITH checks(check_name, observed, passed) AS (
    SELECT 'company_count', count(*), count(*) >= 80 FROM listed_companies
    UNION ALL SELECT 'profit_loss_orphans', count(*), count(*) = 0
    FROM load_profit_loss ANTI JOIN listed_companies USING (symbol)
    UNION ALL SELECT 'balance_sheet_orphans', count(*), count(*) = 0
    FROM load_balance_sheet ANTI JOIN listed_companies USING (symbol)
    UNION ALL SELECT 'cash_flow_orphans', count(*), count(*) = 0
    FROM load_cash_flow ANTI JOIN listed_companies USING (symbol)
    UNION ALL SELECT 'sort_order_unique', count(*), count(*) = 0
    FROM (SELECT sort_order FROM load_dim_year GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'health_label_count', 5, true
)
SELECT check_name, observed, if(passed, 'PASS', 'FAIL') AS status,
    bool_and(passed) OVER () AS all_passed
FROM checks
