SELECT symbol, computed_on, count(*) FILTER (dividend_payout > 0) AS paying_periods,
    coalesce(arg_max(dividend_payout, pos), 0)::DOUBLE AS payout,
    round((5 * least(paying_periods, 12) + least(greatest(payout, 0), 80) / 2)::DECIMAL(18, 10), 2)
        ::DOUBLE AS dividend_score
FROM profit_rows_by_run GROUP BY symbol, computed_on
