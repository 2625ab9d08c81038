SELECT sector, fiscal_year, sum(borrowings)::DOUBLE AS total_borrowings,
    avg(debt_to_equity) AS avg_debt_to_equity,
    list_sum([sum(equity_capital), sum(reserves)]) / nullif(sum(total_assets), 0) AS equity_ratio,
    list_sum([sum(operating_activity), sum(investing_activity)])::DOUBLE AS free_cash_flow,
    sum(operating_activity) / nullif(sum(net_profit), 0) AS cash_conversion,
    count(*) FILTER (facts.free_cash_flow > 0) AS positive_fcf_rows
FROM all_dated_rows AS facts JOIN sector_members USING (symbol) GROUP BY sector, fiscal_year
