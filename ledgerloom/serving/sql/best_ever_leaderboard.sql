-- with scoring_runs = year_end_runs
WITH records AS (
    SELECT * FROM health_scores
    QUALIFY rank() OVER (PARTITION BY symbol ORDER BY overall_score DESC, computed_on DESC) = 1
)
SELECT (row_number() OVER (ORDER BY overall_score DESC, symbol))::INT AS position,
    company_name, sector, records.*
FROM records JOIN load_dim_company USING (symbol) QUALIFY position <= 20
