SELECT table_name, symbol, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id
FROM export_keys WHERE symbol IS NOT NULL AND NOT listed GROUP BY ALL
