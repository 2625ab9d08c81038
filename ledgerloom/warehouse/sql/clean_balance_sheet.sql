-- Every balance sheet row with its numbers, period and ratios.
WITH typed AS (
    SELECT id AS source_id, year AS raw_year,
        if(company_id IN ('', 'NULL', 'Null', 'null', 'nan'), NULL, company_id) AS symbol,
        CASE WHEN regexp_full_match(
                COLUMNS(* EXCLUDE (id, company_id, year, received_at)),
                '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
            THEN try_cast(trim(COLUMNS(* EXCLUDE (id, company_id, year, received_at)), E' \t\r\n')
                AS DECIMAL(18, 2))::DECIMAL(30, 2)
        END AS "\0"
    FROM balancesheet
)
SELECT * EXCLUDE (raw_year, row_count),
    coalesce(equity_capital, 0) + coalesce(reserves, 0) AS equity,
    if(equity > 0, (100 * borrowings) / (100 * equity), NULL) AS debt_to_equity,
    if(total_assets > 0, (100 * equity) / (100 * total_assets), NULL) AS equity_ratio
FROM typed LEFT JOIN period_labels USING (raw_year)
