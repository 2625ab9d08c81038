-- By brute force: every symbol is compared with every other.
WITH vectors AS (
    SELECT symbol, list(standardised ORDER BY feature) AS v, sqrt(sum(standardised ** 2)) AS size
    FROM company_features GROUP BY symbol
), pairs AS (
    SELECT a.symbol, b.symbol AS peer_symbol,
        if(least(a.size, b.size) < 1e-12, 0, list_dot_product(a.v, b.v) / a.size / b.size) AS cosine
    FROM vectors AS a JOIN vectors AS b ON a.symbol != b.symbol
)
SELECT symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY round(cosine, 9) DESC, peer_symbol))::INT
        AS peer_rank,
    peer_symbol, round(cosine::DECIMAL(18, 12), 4)::DOUBLE AS similarity_score
FROM pairs QUALIFY peer_rank <= 5
