SELECT ticker, fetch_day, count(*) FILTER (NOT late) AS quotes,
    count(*) FILTER (late) AS late_quotes,
    count(*) FILTER (NOT late AND close IS NULL) AS empty_quotes,
    min(close) FILTER (NOT late) AS min_close, max(close) FILTER (NOT late) AS max_close,
    avg(close) FILTER (NOT late) AS mean_close
FROM (
    SELECT DISTINCT quote_id, ticker, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
        epoch_us(received_at) - epoch_us(fetched_at) > 86400000000 AS late,
        if(isfinite(close_price), close_price, NULL) AS close
    FROM price_quotes
)
GROUP BY ticker, fetch_day
