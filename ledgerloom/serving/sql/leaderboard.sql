WITH boards AS (
    SELECT *, row_number() OVER (PARTITION BY board ORDER BY overall_score DESC, symbol) AS place,
        count(*) OVER (PARTITION BY board) AS n
    FROM (SELECT unnest(['ALL', health_label]) AS board, * FROM scored_companies)
)
SELECT 'top' AS side, place::INT AS position, * EXCLUDE (place, n) FROM boards WHERE place <= 20
UNION ALL
SELECT 'bottom', (n + 1 - place)::INT, * EXCLUDE (place, n) FROM boards WHERE place > n - 10
