WITH pairs AS (
    SELECT *, tickers[place] AS ticker,
        try_cast(closes[place]::VARCHAR AS DECIMAL(12, 4)) AS delivered
    FROM (SELECT *, generate_subscripts(tickers, 1) AS place FROM price_batches)
), winners AS (
    SELECT ticker[:-4] AS symbol, price_date, delivered
    FROM pairs WHERE ends_with(ticker, '.NS') AND length(ticker) > 3 AND abs(delivered) < 1e8
    QUALIFY row_number() OVER (
        PARTITION BY ticker, price_date ORDER BY fetched_at DESC, batch_id DESC, place DESC
    ) = 1
)
SELECT symbol, price_date, coalesce(delivered, stored.close_price) AS close_price,
    CASE WHEN delivered IS NULL THEN 'kept' WHEN stored.close_price IS NULL THEN 'inserted'
         ELSE 'updated' END AS action
FROM load_stock_prices AS stored FULL JOIN winners USING (symbol, price_date)
