WITH ranges(scheme, min_score, max_score, band) AS (
    SELECT 'histogram', low::INT, low::INT + 10, NULL FROM range(0, 100, 10) AS bins(low)
    UNION ALL
    SELECT 'label_band', low::INT, low::INT + 20,
        ['POOR', 'WEAK', 'AVERAGE', 'GOOD', 'EXCELLENT'][low // 20 + 1]
    FROM range(0, 100, 20) AS bands(low)
)
SELECT scheme, min_score, max_score, band, count(symbol) AS companies
FROM ranges LEFT JOIN health_scores
    ON overall_score >= min_score AND (overall_score < max_score OR max_score = 100)
GROUP BY ALL
