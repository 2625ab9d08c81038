WITH offered AS (
    SELECT table_name, id, symbol, period, listed AND period IS NOT NULL AS accepted
    FROM export_keys WHERE table_name != 'prosandcons'
    UNION ALL
    SELECT 'prosandcons', source_id, symbol, '',
        coalesce(symbol IN (SELECT symbol FROM listed_companies), false)
    FROM clean_remarks
), counted AS (
    SELECT loaded_into, count(id) AS rows_offered, count(id) FILTER (NOT accepted) AS rows_rejected,
        if(loaded_into IN ('fact_pros_cons', 'fact_documents'), count(id) FILTER (accepted),
            count(DISTINCT (symbol, period)) FILTER (accepted)) AS rows_loaded
    FROM export_layouts LEFT JOIN offered USING (table_name) GROUP BY loaded_into
)
SELECT loaded_into AS table_name, rows_offered, rows_rejected,
    rows_offered - rows_rejected - rows_loaded AS rows_superseded, rows_loaded
FROM counted
