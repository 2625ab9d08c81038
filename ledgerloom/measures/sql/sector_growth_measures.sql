SELECT * FROM (
    SELECT sector, count(*) AS companies, avg(roe_percentage) AS avg_roe
    FROM sector_members GROUP BY sector
) LEFT JOIN (
    SELECT sector, avg(compounded_sales_growth_pct) FILTER (period = '3Y') AS sales_cagr_3y,
        avg(compounded_sales_growth_pct) FILTER (period = '5Y') AS sales_cagr_5y,
        avg(compounded_sales_growth_pct) FILTER (period = '10Y') AS sales_cagr_10y,
        avg(roe_pct) FILTER (period = 'TTM') AS roe_last_year
    FROM seller_figures JOIN sector_members USING (symbol) GROUP BY sector
) USING (sector)
