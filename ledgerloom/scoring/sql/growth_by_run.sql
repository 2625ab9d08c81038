WITH history AS (
    SELECT symbol, computed_on, avg(growth_pct) AS finite_mean,
        bool_or(previous = 0 AND filled > 0) AS up, bool_or(previous = 0 AND filled < 0) AS down
    FROM profit_rows_by_run JOIN sales_changes USING (symbol, year_label) GROUP BY ALL
), growth AS (
    SELECT *, coalesce(compounded_profit_growth_pct, 0)::DOUBLE AS p,
        coalesce(compounded_sales_growth_pct::DOUBLE,
            CASE WHEN up AND down THEN 0 WHEN up THEN 30 WHEN down THEN -5 END, finite_mean, 0) AS g
    FROM history LEFT JOIN stated_growth USING (symbol)
)
SELECT symbol, computed_on, if(compounded_sales_growth_pct IS NULL, 'history', 'seller') AS basis,
    round((50 * (least(greatest(g, -5), 30) + 5) / 35
        + least(greatest(p, -10), 40) + 10)::DECIMAL(18, 10), 2)::DOUBLE AS growth_score
FROM growth
