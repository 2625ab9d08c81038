SELECT sector, count(*) AS companies,
    count(*) FILTER (health_label = 'EXCELLENT') AS excellent,
    count(*) FILTER (health_label = 'GOOD') AS good,
    count(*) FILTER (health_label = 'AVERAGE') AS average,
    count(*) FILTER (health_label = 'WEAK') AS weak,
    count(*) FILTER (health_label = 'POOR') AS poor,
    weak + poor AS needing_attention, 100 * (excellent + good) / count(*) AS healthy_pct,
    first(symbol ORDER BY overall_score DESC, symbol) AS top_symbol,
    max(overall_score) AS top_score, arg_max(health_label, overall_score) AS top_label,
    CASE top_label WHEN 'EXCELLENT' THEN '#2ECC71' WHEN 'GOOD' THEN '#82E0AA'
        WHEN 'AVERAGE' THEN '#F7DC6F' WHEN 'WEAK' THEN '#F0A500' ELSE '#E74C3C' END AS top_color
FROM health_scores JOIN sector_members USING (symbol) GROUP BY sector
