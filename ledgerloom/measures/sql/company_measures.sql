WITH facts AS (
    SELECT *, fiscal_year = max(fiscal_year) FILTER (statement = 'balance')
        OVER (PARTITION BY symbol) AS last_year
    FROM all_dated_rows
)
SELECT symbol, avg(debt_to_equity) FILTER (last_year) AS latest_debt_to_equity,
    CASE WHEN round(latest_debt_to_equity, 13) < 0.1 THEN 'Debt Free'
         WHEN latest_debt_to_equity IS NOT NULL THEN 'Has Debt' END AS debt_flag,
    count(*) FILTER (free_cash_flow > 0) AS positive_fcf_periods,
    sum(operating_activity) / nullif(sum(net_profit), 0) AS cash_conversion,
    avg(dividend_payout) AS avg_payout,
    if(5 * count(*) FILTER (dividend_payout > 0)
        >= 4 * nullif(count(*) FILTER (statement = 'profit'), 0), 'Yes', 'No') AS consistent_payer
FROM listed_companies LEFT JOIN facts USING (symbol) GROUP BY symbol
