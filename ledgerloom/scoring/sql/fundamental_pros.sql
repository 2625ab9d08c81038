WITH findings(symbol, rule, confidence, tested, wording) AS (
    SELECT symbol, 'P1', 0.95, NULL, 'Debt is below a tenth of equity'
    FROM latest_snapshot WHERE debt_to_equity < 0.1
    UNION ALL SELECT symbol, 'P2', 0.9, roe_pct, 'Return on equity was #% over three years'
    FROM seller_figures WHERE period = '3Y' AND roe_pct > 20
    UNION ALL SELECT symbol, 'P3', 0.9, sum(dividend_payout) * 0.2,
        'Paid out #% of profits over five periods'
    FROM dated_profit_loss WHERE pos > n - 5 AND dividend_payout > 30
    GROUP BY symbol HAVING count(*) = 5
    UNION ALL SELECT symbol, 'P4', 0.9, compounded_sales_growth_pct,
        'Sales grew by #% a year for ten years'
    FROM seller_figures WHERE period = '10Y' AND compounded_sales_growth_pct > 15
    UNION ALL SELECT symbol, 'P5', 0.85, NULL, 'Operating margin is rising'
    FROM known_margins WHERE m[1] > m[2] AND m[2] > m[3]
    UNION ALL SELECT symbol, 'P6', 0.85, NULL, 'Operating cash exceeded profit three years running'
    FROM shared_years WHERE back <= 3 AND cash > profit GROUP BY symbol HAVING count(*) = 3
    UNION ALL SELECT symbol, 'P7', 0.85, compounded_profit_growth_pct,
        'Profit grew by #% a year for three years'
    FROM seller_figures WHERE period = '3Y' AND compounded_profit_growth_pct > 15
)
SELECT symbol, rule, confidence::DOUBLE AS confidence, round(tested, 1)::DOUBLE AS figure,
    replace(wording, '#', coalesce(figure::VARCHAR, '')) AS text
FROM findings SEMI JOIN listed_companies USING (symbol) SEMI JOIN reporting_symbols USING (symbol)
