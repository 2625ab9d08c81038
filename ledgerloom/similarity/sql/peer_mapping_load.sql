SELECT peers.symbol, peer_rank, peer_symbol, company_name AS peer_name, sector AS peer_sector,
    similarity_score, DATE '2025-04-01' AS computed_at
FROM nearest_peers AS peers SEMI JOIN listed_companies USING (symbol)
JOIN load_dim_company AS peer ON peer.symbol = peer_symbol
