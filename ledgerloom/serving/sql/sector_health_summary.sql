SELECT *, (row_number() OVER (ORDER BY round(avg_overall, 11) DESC, sector))::INT AS position
FROM (
    SELECT sector, count(*) AS company_count, favg(COLUMNS('(.*)_score')) AS "avg_\1"
    FROM scored_companies GROUP BY sector
)
