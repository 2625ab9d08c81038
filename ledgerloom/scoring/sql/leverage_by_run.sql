SELECT *, round((6 * (10 - debt_to_equity) + 40 * equity_ratio)::DECIMAL(18, 10), 2)::DOUBLE
    AS leverage_score
FROM (
    SELECT symbol, computed_on,
        least(greatest(coalesce(arg_max(debt_to_equity, pos), 5), 0), 10) AS debt_to_equity,
        least(greatest(coalesce(arg_max(equity_ratio, pos), 0), 0), 1) AS equity_ratio
    FROM dated_balance_sheet SEMI JOIN listed_companies USING (symbol)
    JOIN scoring_runs ON fiscal_year <= through_year
    GROUP BY symbol, computed_on
)
