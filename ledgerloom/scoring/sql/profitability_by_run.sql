SELECT symbol, computed_on,
    coalesce(arg_max(net_profit_margin_pct, pos), 0) AS net_margin,
    coalesce(100 * arg_max(operating_profit, pos) / nullif(arg_max(sales, pos), 0), 0)
        AS operating_margin,
    coalesce(arg_max(interest_coverage, pos), 0) AS coverage,
    round((40 * (least(greatest(net_margin, -20), 40) + 20) / 60
        + 40 * (least(greatest(operating_margin, -10), 50) + 10) / 60
        + 20 * least(greatest(coverage, 0), 30) / 30)::DECIMAL(18, 10), 2)::DOUBLE
        AS profitability_score
FROM profit_rows_by_run GROUP BY symbol, computed_on
