SELECT symbol, company_name, sector, website, roce_percentage::DOUBLE AS roce_percentage,
    roe_percentage::DOUBLE AS roe_percentage,
    row_number() OVER (ORDER BY company_name NULLS LAST, symbol) AS position,
    (position + 19) // 20 AS page
FROM load_dim_company JOIN health_scores USING (symbol)
WHERE sector ILIKE 'banking' AND health_label = 'WEAK'
    AND (symbol ILIKE '%bank%' OR company_name ILIKE '%bank%')
    AND (symbol ILIKE '%ltd%' OR company_name ILIKE '%ltd%')
