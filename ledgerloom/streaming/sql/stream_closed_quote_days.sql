-- The days that ended at least a week before the newest fetch, if all quotes arrive at once.
SELECT * FROM stream_daily_quote_stats QUALIFY fetch_day + 8 <= max(fetch_day) OVER ()
