WITH profiles AS (
    SELECT symbol, company_name, sector, coalesce(roce_percentage, 0)::DOUBLE AS roce,
        coalesce(roe_percentage, 0)::DOUBLE AS roe, scores.* EXCLUDE (symbol, computed_on)
    FROM load_dim_company LEFT JOIN health_scores AS scores USING (symbol)
)
SELECT requests.symbol AS requested, if(profiles.symbol IS NULL, 'Not found', NULL) AS error,
    profiles.*
FROM sector_map AS requests LEFT JOIN profiles ON profiles.symbol = upper(requests.symbol)
