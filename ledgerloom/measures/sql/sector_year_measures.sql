WITH totals AS (
    SELECT sector, fiscal_year, sum(sales)::DOUBLE AS total_revenue,
        sum(net_profit)::DOUBLE AS total_net_profit, avg(opm_percentage) AS avg_opm,
        avg(dividend_payout) AS avg_payout,
        100 * total_net_profit / nullif(total_revenue, 0) AS net_margin_pct,
        100 * sum(expenses) / nullif(total_revenue, 0) AS expense_ratio_pct,
        sum(operating_profit) / nullif(sum(interest), 0) AS interest_coverage
    FROM dated_profit_loss JOIN sector_members USING (symbol) GROUP BY sector, fiscal_year
)
SELECT this.*,
    100 * (this.total_revenue / nullif(earlier.total_revenue, 0) - 1) AS revenue_yoy_pct,
    100 * (this.total_net_profit / nullif(earlier.total_net_profit, 0) - 1) AS profit_yoy_pct
FROM totals AS this LEFT JOIN totals AS earlier
    ON earlier.sector = this.sector AND earlier.fiscal_year = this.fiscal_year - 1
