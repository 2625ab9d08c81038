WITH summaries AS (
    SELECT metric, count(v) AS n, count(*) FILTER (v > 0) AS n_positive,
        count(*) FILTER (v < 0) AS n_negative, favg(v) AS mean, stddev_samp(v) AS std,
        min(v) AS minimum, quantile_cont(v, 0.25) AS q1, median(v) AS median,
        quantile_cont(v, 0.75) AS q3, max(v) AS maximum
    FROM unnest([
        'sales', 'net_profit', 'opm_percentage', 'net_profit_margin_pct', 'interest_coverage',
        'borrowings', 'total_assets', 'debt_to_equity', 'equity_ratio', 'operating_activity',
        'free_cash_flow'
    ]) AS metrics(metric) LEFT JOIN latest_metrics USING (metric)
    GROUP BY metric
)
SELECT metric, n, n_positive, n_negative,
    round(COLUMNS(* EXCLUDE (metric, n, n_positive, n_negative))::DECIMAL(38, 8), 2)::DOUBLE AS "\0"
FROM summaries
