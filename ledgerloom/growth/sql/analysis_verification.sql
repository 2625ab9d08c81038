WITH spreads AS (
    SELECT symbol, round(max(roe_pct) - min(roe_pct), 2) AS roe_spread,
        sum(count(*)) OVER ()::BIGINT AS total_rows,
        sum(count(stock_price_cagr_pct)) OVER ()::BIGINT AS rows_with_stock_cagr
    FROM growth_analysis_refresh GROUP BY symbol
)
SELECT (row_number() OVER (ORDER BY roe_spread DESC, symbol))::INT AS position, *
FROM spreads WHERE roe_spread IS NOT NULL QUALIFY position <= 10
