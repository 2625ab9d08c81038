-- A close is read through its shortest decimal spelling, so that 1.00005 becomes 1.0001.
SELECT ticker[:-4] AS symbol, price_date, rounded AS close_price, quote_id
FROM (SELECT *, try_cast(close_price::VARCHAR AS DECIMAL(12, 4)) AS rounded FROM price_quotes)
WHERE ends_with(ticker, '.NS') AND length(ticker) > 3 AND abs(rounded) < 1e8
QUALIFY row_number() OVER (
    PARTITION BY ticker, price_date ORDER BY fetched_at DESC, quote_id DESC
) = 1
