SELECT symbol, interest_coverage,
    CASE WHEN interest_coverage > 5 THEN 'Safe' WHEN interest_coverage > 2 THEN 'Watch'
         ELSE 'High Risk' END AS risk,
    row_number() OVER (ORDER BY interest_coverage DESC, symbol) AS coverage_rank,
    interest_coverage < 2 AS below_two, debt_to_equity, debt_to_equity >= 2 AS high_debt
FROM latest_snapshot WHERE interest_coverage IS NOT NULL
