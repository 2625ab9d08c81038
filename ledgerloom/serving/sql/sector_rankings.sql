SELECT symbol, sector, overall_score, health_label,
    row_number() OVER (PARTITION BY sector ORDER BY overall_score DESC, symbol) AS sector_rank,
    count(*) OVER (PARTITION BY sector) AS sector_size,
    sector_rank <= 4 AS on_radar, sector_rank <= 8 AS on_peer_chart
FROM scored_companies
