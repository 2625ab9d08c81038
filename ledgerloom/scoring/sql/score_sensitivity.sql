SELECT dimension, weight::DOUBLE AS weight, avg(shift) / 1.05 AS mean_abs_change,
    row_number() OVER (ORDER BY sum(shift) DESC, turn) = 1 AS most_sensitive
FROM (
    SELECT *, abs(sum(weight * score) OVER (PARTITION BY symbol) + 0.05 * score
        - 1.05 * overall_score::DECIMAL(9, 2)) AS shift
    FROM dimension_scores
)
GROUP BY dimension, weight, turn
