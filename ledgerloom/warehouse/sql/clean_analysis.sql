-- Every row of the data seller with its period and its four figures.
WITH cells AS (
    SELECT *, [compounded_sales_growth, compounded_profit_growth, stock_price_cagr, roe] AS cells
    FROM analysis
), parsed AS (
    SELECT id, if(company_id IN ('', 'NULL', 'Null', 'null', 'nan'), NULL, company_id) AS symbol,
        [coalesce(nullif(regexp_extract(c, '(\d+)[ \t\r\n]*[Yy]ear', 1), '') || 'Y',
                  if(c ILIKE '%ttm%', 'TTM', NULL)) FOR c IN cells] AS p,
        [regexp_extract(c, '([\d.-]+)[ \t\r\n]*%', 1) FOR c IN cells] AS runs
    FROM cells
), figures AS (
    SELECT *, [if(regexp_full_match(r, '-?(\d+\.?\d*|\.\d+)'), try_cast(r AS DECIMAL(18, 2)), NULL)
               FOR r IN runs] AS v
    FROM parsed
)
SELECT id, symbol, coalesce(p[1], p[2], p[3], p[4]) AS period,
    v[1] AS compounded_sales_growth_pct, v[2] AS compounded_profit_growth_pct,
    v[3] AS stock_price_cagr_pct, v[4] AS roe_pct
FROM figures
