WITH payers AS (
    SELECT sector, fiscal_year, 5 * count(*) FILTER (dividend_payout > 0) >= 4 * count(*) AS steady
    FROM dated_profit_loss JOIN sector_members USING (symbol) GROUP BY ALL
), health AS (
    SELECT sector, top_score AS latest_health_score, top_label AS health_label,
        top_color AS health_color, excellent AS excellent_companies,
        needing_attention AS companies_needing_attention
    FROM health_overview
)
SELECT * EXCLUDE (steady, companies), if(steady, 'Yes', 'No') AS consistent_payer,
    avg_debt_to_equity AS latest_debt_to_equity,
    CASE WHEN round(avg_debt_to_equity, 13) < 0.1 THEN 'Debt Free'
         WHEN avg_debt_to_equity IS NOT NULL THEN 'Has Debt' END AS debt_flag
FROM sector_balance_measures
LEFT JOIN sector_year_measures USING (sector, fiscal_year)
LEFT JOIN payers USING (sector, fiscal_year)
JOIN sector_growth_measures USING (sector)
JOIN health USING (sector)
