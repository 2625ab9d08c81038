SELECT symbol, price_date, close_price FROM stream_price_upsert
