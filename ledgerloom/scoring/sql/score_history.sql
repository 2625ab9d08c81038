-- with scoring_runs = year_end_runs
SELECT symbol, computed_on, overall_score, health_label,
    (row_number() OVER (PARTITION BY symbol ORDER BY computed_on DESC))::INT AS recency,
    row_number() OVER (PARTITION BY symbol ORDER BY overall_score DESC, computed_on DESC) = 1
        AS is_best
FROM health_scores
