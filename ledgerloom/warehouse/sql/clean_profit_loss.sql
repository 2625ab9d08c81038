-- Every profit and loss row with its numbers, period and ratios.
WITH typed AS (
    SELECT id AS source_id, year AS raw_year,
        if(company_id IN ('', 'NULL', 'Null', 'null', 'nan'), NULL, company_id) AS symbol,
        CASE WHEN regexp_full_match(
                COLUMNS(* EXCLUDE (id, company_id, year, received_at)),
                '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
            THEN try_cast(trim(COLUMNS(* EXCLUDE (id, company_id, year, received_at)), E' \t\r\n')
                AS DECIMAL(18, 2))::DECIMAL(30, 2)
        END AS "\0"
    FROM profitandloss
)
SELECT * EXCLUDE (raw_year, row_count),
    if(sales > 0, (10000 * net_profit) / (100 * sales), NULL) AS net_profit_margin_pct,
    if(sales > 0, (10000 * expenses) / (100 * sales), NULL) AS expense_ratio_pct,
    if(interest > 0, (100 * operating_profit) / (100 * interest), NULL) AS interest_coverage
FROM typed LEFT JOIN period_labels USING (raw_year)
