WITH number_cells AS (
    SELECT 'companies' AS table_name,
        [face_value, book_value, roce_percentage, roe_percentage] AS cells
    FROM companies
    UNION ALL SELECT 'profitandloss', [*COLUMNS(* EXCLUDE (id, company_id, year, received_at))]
    FROM profitandloss
    UNION ALL SELECT 'balancesheet', [*COLUMNS(* EXCLUDE (id, company_id, year, received_at))]
    FROM balancesheet
    UNION ALL SELECT 'cashflow', [*COLUMNS(* EXCLUDE (id, company_id, year, received_at))]
    FROM cashflow
), bad_rows AS (
    SELECT table_name FROM number_cells
    WHERE len([c FOR c IN cells IF c NOT IN ('', 'NULL', 'Null', 'null', 'nan') AND (
        NOT regexp_full_match(trim(c, E' \t\r\n'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        OR try_cast(trim(c, E' \t\r\n') AS DECIMAL(18, 2)) IS NULL)]) > 0
), keys AS (
    SELECT *, symbol IS NOT NULL AND period IS NOT NULL
            AND table_name NOT IN ('prosandcons', 'annual_reports') AS complete,
        length(symbol) > 20 OR (length(period) > 20 AND table_name != 'analysis')
            OR (table_name = 'annual_reports' AND id IN (
                SELECT id FROM annual_reports WHERE length(trim(year, E' \t\r\n')) > 10)) AS long
    FROM export_keys
)
SELECT table_name, count(id) AS row_count,
    count(id) FILTER (symbol IS NULL) AS missing_symbol,
    count(symbol) FILTER (NOT listed) AS unknown_symbol,
    count(id) FILTER (period IS NULL) AS missing_period,
    count(*) FILTER (complete) - count(DISTINCT (symbol, period)) FILTER (complete)
        AS duplicate_key,
    (SELECT count(*) FROM bad_rows WHERE bad_rows.table_name = layouts.table_name) AS bad_number,
    count(*) FILTER (long) AS too_long
FROM export_layouts AS layouts LEFT JOIN keys USING (table_name)
GROUP BY table_name
