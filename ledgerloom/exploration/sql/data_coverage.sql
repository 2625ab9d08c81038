SELECT symbol, count(*) AS periods, count(DISTINCT fiscal_year) AS fiscal_years,
    avg((sales IS NULL)::INT) AS null_sales, avg((net_profit IS NULL)::INT) AS null_net_profit,
    avg((opm_percentage IS NULL)::INT) AS null_opm, avg((eps IS NULL)::INT) AS null_eps,
    avg((interest_coverage IS NULL)::INT) AS null_coverage, null_coverage > 0.5 AS sparse_coverage,
    CASE WHEN fiscal_years < 5 THEN 'short' WHEN fiscal_years < 10 THEN 'medium' ELSE 'long' END
        AS history
FROM dated_profit_loss GROUP BY symbol
