WITH candidates AS (
    SELECT metric, symbol, 'latest' AS year_label, v AS metric_value
    FROM latest_metrics WHERE metric IN ('debt_to_equity', 'opm_percentage')
    UNION ALL SELECT 'sales_growth', * FROM plausible_growth
), quartiles AS (
    SELECT metric, quantile_cont(metric_value, [0.25, 0.75]) AS q FROM candidates GROUP BY metric
)
SELECT candidates.*, 2.5 * q[1] - 1.5 * q[2] AS lower_fence, 2.5 * q[2] - 1.5 * q[1] AS upper_fence
FROM candidates JOIN quartiles USING (metric)
WHERE metric_value < lower_fence - 1e-11 OR metric_value > upper_fence + 1e-11
