WITH ends AS (
    SELECT symbol, max(price_date) AS end_date, arg_max(close_price, price_date) AS end_close
    FROM load_stock_prices GROUP BY symbol
), limits AS (
    SELECT *, (end_date - to_years(span))::DATE + 45 AS latest_start
    FROM (SELECT *, unnest([10, 5, 3]) AS span FROM ends)
)
SELECT limits.symbol, span || 'Y' AS period, price_date AS start_date, end_date,
    CASE WHEN close_price > 0 AND end_close >= 0 THEN round(
        (100 * (pow(end_close / close_price, 365.25 / (end_date - price_date)) - 1))
            ::DECIMAL(38, 10), 2)::DOUBLE
    END AS stock_price_cagr_pct
FROM limits ASOF LEFT JOIN load_stock_prices AS prices
    ON limits.symbol = prices.symbol AND latest_start >= price_date
