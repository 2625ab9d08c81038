SELECT year_label, (row_number() OVER (ORDER BY sort_order, year_label))::INT AS year_id,
    fiscal_year, sort_order, is_ttm, is_half_year, make_date(fiscal_year, 3, 31) AS year_date
FROM (
    SELECT * FROM (
        SELECT 1 AS turn, id, year FROM balancesheet
        UNION ALL SELECT 2, id, year FROM profitandloss
        UNION ALL SELECT 3, id, year FROM cashflow
    ) JOIN period_labels ON year = raw_year
    QUALIFY row_number() OVER (PARTITION BY year_label ORDER BY turn, id) = 1
)
