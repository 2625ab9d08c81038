WITH cells(grid, symbol, fiscal_year, v) AS (
    SELECT 'sales_growth', symbol, fiscal_year, growth_pct
    FROM dated_profit_loss JOIN sales_changes USING (symbol, year_label) WHERE fiscal_year >= 2016
    UNION ALL SELECT 'it_opm', symbol, fiscal_year, opm_percentage
    FROM dated_profit_loss JOIN load_dim_company USING (symbol) WHERE sector = 'IT'
    UNION ALL SELECT 'banking_eps', symbol, fiscal_year, eps
    FROM dated_profit_loss JOIN load_dim_company USING (symbol) WHERE sector = 'Banking'
)
SELECT grid, symbol,
    avg(v) FILTER (fiscal_year = 2015) AS fy2015,
    avg(v) FILTER (fiscal_year = 2016) AS fy2016,
    avg(v) FILTER (fiscal_year = 2017) AS fy2017,
    avg(v) FILTER (fiscal_year = 2018) AS fy2018,
    avg(v) FILTER (fiscal_year = 2019) AS fy2019,
    avg(v) FILTER (fiscal_year = 2020) AS fy2020,
    avg(v) FILTER (fiscal_year = 2021) AS fy2021,
    avg(v) FILTER (fiscal_year = 2022) AS fy2022,
    avg(v) FILTER (fiscal_year = 2023) AS fy2023,
    avg(v) FILTER (fiscal_year = 2024) AS fy2024,
    avg(v) FILTER (fiscal_year = 2025) AS fy2025
FROM cells WHERE v IS NOT NULL AND fiscal_year BETWEEN 2015 AND 2025 GROUP BY grid, symbol
