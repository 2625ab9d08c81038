SELECT sector, peer_sector, count(*) AS pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY sector) AS share,
    avg(similarity_score) AS mean_similarity
FROM (
    SELECT coalesce(own.sector, 'Unknown') AS sector,
        coalesce(peer.sector, 'Unknown') AS peer_sector,
        similarity_score
    FROM nearest_peers LEFT JOIN load_dim_company AS own USING (symbol)
    LEFT JOIN load_dim_company AS peer ON peer.symbol = peer_symbol
)
GROUP BY sector, peer_sector
