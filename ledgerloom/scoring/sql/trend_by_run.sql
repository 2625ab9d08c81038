WITH recent AS (
    SELECT * FROM profit_rows_by_run
    QUALIFY fiscal_year >= max(fiscal_year) OVER (PARTITION BY computed_on) - 3
), centred AS (
    SELECT *, (2 * (pos - avg(pos) OVER (PARTITION BY symbol, computed_on)))::INT AS x FROM recent
), slopes AS (
    SELECT symbol, computed_on,
        if(count(sales) < 2, 0, sum(200 * x * sales) / sum(100 * x * x)) AS sales_slope,
        if(count(net_profit) < 2, 0, sum(200 * x * net_profit) / sum(100 * x * x)) AS profit_slope
    FROM centred GROUP BY ALL
)
SELECT *, round((25 * (
        rank() OVER by_sales + count(*) OVER by_sales
        + rank() OVER by_profit + count(*) OVER by_profit
    ) / count(*) OVER (PARTITION BY computed_on))::DECIMAL(18, 10), 2)::DOUBLE AS trend_score
FROM slopes
WINDOW by_sales AS (PARTITION BY computed_on ORDER BY sales_slope),
    by_profit AS (PARTITION BY computed_on ORDER BY profit_slope)
