WITH cash AS (
    SELECT symbol, computed_on,
        coalesce(arg_max(operating_activity, pos), 0)::DOUBLE AS operating_cash,
        arg_max(free_cash_flow, pos)::DOUBLE AS free_cash
    FROM dated_cash_flow SEMI JOIN listed_companies USING (symbol)
    JOIN scoring_runs ON fiscal_year <= through_year
    GROUP BY symbol, computed_on
), profits AS (
    SELECT symbol, computed_on, arg_max(net_profit, pos) AS profit
    FROM profit_rows_by_run GROUP BY ALL
)
SELECT cash.*, least(greatest(coalesce(operating_cash / nullif(profit, 0), 0), -2), 5)
    AS conversion,
    round((40 * (least(greatest(operating_cash, -5000), 50000) + 5000) / 55000
        + 30 * (least(greatest(free_cash, -10000), 40000) + 10000) / 50000
        + 30 * (conversion + 2) / 7)::DECIMAL(18, 10), 2)::DOUBLE AS cashflow_score
FROM cash LEFT JOIN profits USING (symbol, computed_on)
