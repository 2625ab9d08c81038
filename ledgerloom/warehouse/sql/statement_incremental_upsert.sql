WITH deliveries AS (
    SELECT DISTINCT id AS source_id, epoch(received_at) >= epoch(DATE '2025-03-01') AS later
    FROM profitandloss
)
SELECT symbol, year_label, source_id, sales, operating_profit, net_profit,
    CASE WHEN NOT later THEN 'kept'
         WHEN bool_and(later) OVER (PARTITION BY symbol, year_label) THEN 'inserted'
         ELSE 'updated' END AS action
FROM clean_profit_loss JOIN deliveries USING (source_id) SEMI JOIN listed_companies USING (symbol)
WHERE year_label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, year_label ORDER BY later DESC, source_id DESC) = 1
