WITH texts AS (
    SELECT symbol,
        (list(text ORDER BY source, source_id, dimension) FILTER (is_pro))[:5] AS first_pros,
        (list(text ORDER BY source, source_id, dimension) FILTER (NOT is_pro))[:5] AS first_cons
    FROM (SELECT * FROM load_pros_cons UNION ALL BY NAME SELECT * FROM score_insights)
    GROUP BY symbol
), peer_lists AS (
    SELECT symbol, list(struct_pack(peer_rank, peer_symbol, peer_name, peer_sector,
        similarity_score) ORDER BY peer_rank) AS ranked
    FROM peer_mapping_load GROUP BY symbol
), cards AS (
    SELECT symbol, struct_pack(overall_score, profitability_score, growth_score, leverage_score,
        cashflow_score, dividend_score, trend_score, health_label) AS latest_score
    FROM health_scores
)
SELECT symbol, company_name, sector, website, roce_percentage::DOUBLE AS roce_percentage,
    roe_percentage::DOUBLE AS roe_percentage, latest_score, coalesce(first_pros, []) AS pros,
    coalesce(first_cons, []) AS cons, coalesce(ranked, []) AS peers
FROM load_dim_company
LEFT JOIN cards USING (symbol) LEFT JOIN texts USING (symbol) LEFT JOIN peer_lists USING (symbol)
