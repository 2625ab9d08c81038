-- Every spelling of a period, and what it means.
WITH spellings AS (
    SELECT year AS raw_year, trim(year, E' \t\r\n') AS t, count(*) AS row_count
    FROM (
        SELECT year FROM profitandloss
        UNION ALL SELECT year FROM balancesheet
        UNION ALL SELECT year FROM cashflow
    )
    WHERE year NOT IN ('', 'NULL', 'Null', 'null', 'nan')
    GROUP BY ALL
), spelt_out AS (
    SELECT *, regexp_full_match(t, '\d{4}\.5') AS half,
        regexp_extract(
            CASE WHEN regexp_full_match(t, '\d{4}\.5') THEN 'Sep ' || t[:4]
                 WHEN regexp_full_match(t, '\d{4}') THEN 'Mar ' || t
                 WHEN regexp_full_match(t, '[A-Za-z]{3}-\d\d') THEN t[:3] || ' 20' || t[5:]
                 ELSE t END,
            '(?s)^([A-Za-z]{3})[ \t\r\n]+(\d{4})(?:[ \t\r\n]+(.+))?$', ['mon', 'yyyy', 'suffix']
        ) AS p
    FROM spellings
), parts AS (
    SELECT *, upper(p.mon[1]) || lower(p.mon[2:]) AS mon, try_cast(p.yyyy AS INT) AS y,
        nullif(p.suffix, '') AS suffix,
        coalesce(month(try_strptime(p.mon, '%b')), 3) AS m
    FROM spelt_out
)
SELECT raw_year,
    CASE WHEN upper(t) = 'TTM' THEN 'TTM' WHEN y IS NULL THEN t
         ELSE mon || ' ' || p.yyyy || coalesce(' (' || suffix || ')', '') END AS year_label,
    (y + (m > 3)::INT)::INT AS fiscal_year,
    CASE WHEN upper(t) = 'TTM' THEN 999999 WHEN y IS NULL THEN 0
         ELSE y * 100 + m + (suffix IS NOT NULL)::INT END::INT AS sort_order,
    upper(t) = 'TTM' AS is_ttm, half OR suffix IS NOT NULL AS is_half_year, row_count
FROM parts
