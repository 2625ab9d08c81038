SELECT symbol, last_year, last_sales, last_year + 1 AS forecast_year,
    round(forecast::DECIMAL(38, 7), 2)::DOUBLE AS forecast_sales,
    round((forecast * 0.85)::DECIMAL(38, 7), 2)::DOUBLE AS conf_lo,
    round((forecast * 1.15)::DECIMAL(38, 7), 2)::DOUBLE AS conf_hi
FROM (
    SELECT symbol, arg_max(fiscal_year, x) AS last_year, arg_max(sales, x)::DOUBLE AS last_sales,
        last_sales + regr_slope(sales, x) AS forecast
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY pos) AS x
        FROM dated_profit_loss WHERE sales IS NOT NULL
    )
    GROUP BY symbol HAVING count(*) >= 4
)
