WITH observed AS (
    SELECT symbol,
        unnest(['avg_opm', 'avg_npm', 'avg_div', 'avg_ic', 'avg_de', 'avg_eqr', 'avg_ocf',
            'avg_fcf', 'growth_3y', 'roe']) AS feature,
        unnest([opm, npm, payout, ic, de, eqr, ocf, fcf, compounded_sales_growth_pct,
            roe_percentage]) AS v
    FROM reporting_symbols
    LEFT JOIN (
        SELECT symbol, avg(opm_percentage) AS opm, avg(net_profit_margin_pct) AS npm,
            avg(dividend_payout) AS payout, avg(interest_coverage) AS ic
        FROM dated_profit_loss GROUP BY symbol
    ) USING (symbol)
    LEFT JOIN (
        SELECT symbol, avg(debt_to_equity) AS de, avg(equity_ratio) AS eqr
        FROM dated_balance_sheet GROUP BY symbol
    ) USING (symbol)
    LEFT JOIN (
        SELECT symbol, avg(operating_activity) AS ocf, avg(free_cash_flow) AS fcf
        FROM dated_cash_flow GROUP BY symbol
    ) USING (symbol)
    LEFT JOIN stated_growth USING (symbol)
    LEFT JOIN listed_companies USING (symbol)
), filled AS (
    SELECT symbol, feature, coalesce(v, median(v) OVER (PARTITION BY feature), 0) AS feature_value,
        v IS NULL AS imputed
    FROM observed
)
SELECT *, if(stddev_pop(feature_value) OVER w < 1e-12, 0,
    (feature_value - avg(feature_value) OVER w) / stddev_pop(feature_value) OVER w) AS standardised
FROM filled WINDOW w AS (PARTITION BY feature)
