"""Definitions of the 28 business measures, as SQL formulas over per-table aggregates.

Statement totals are additive, so they are computed once at a fine grain and then rolled up.
Cross-table formulas combine these aggregates, so fact tables are never joined at row level.
"""

from typing import NamedTuple

from ledgerloom.functions.numeric import (
    exceeds,
    mean_amount,
    percent,
    percent_change,
    safe_divide,
)
from ledgerloom.schemas import BALANCE_SHEET, CASH_FLOW, PROFIT_LOSS
from ledgerloom.scoring.health import health_label, label_color

PROFIT = PROFIT_LOSS.name
BALANCE = BALANCE_SHEET.name
CASH = CASH_FLOW.name
COMPANY = "company"
GROWTH = "growth"
SCORE = "score"

STATEMENT_TOTALS = {
    PROFIT_LOSS: {
        "profit_rows": "count(*)",
        "revenue": "sum(sales)",
        "profit": "sum(net_profit)",
        "costs": "sum(expenses)",
        "operating_result": "sum(operating_profit)",
        "interest_paid": "sum(interest)",
        "opm_sum": "sum(opm_percentage)",
        "opm_count": "count(opm_percentage)",
        "payout_sum": "sum(dividend_payout)",
        "payout_count": "count(dividend_payout)",
        "paying_rows": "count_if(dividend_payout > 0)",
    },
    BALANCE_SHEET: {
        "balance_rows": "count(*)",
        "debt": "sum(borrowings)",
        "equity": "sum(coalesce(equity_capital + reserves, equity_capital, reserves))",
        "assets": "sum(total_assets)",
        "leverage_sum": "sum(debt_to_equity)",
        "leverage_count": "count(debt_to_equity)",
    },
    CASH_FLOW: {
        "operating_cash": "sum(operating_activity)",
        "investing_cash": "sum(investing_activity)",
        "cash_positive_rows": "count_if(free_cash_flow > 0)",
    },
}


def _mean_in_period(column: str, period: str) -> str:
    return mean_amount(f"if(period = '{period}', {column}, NULL)")


COMPANY_TOTALS = {"company_rows": "count(*)", "mean_roe": mean_amount("roe_percentage")}
GROWTH_TOTALS = {
    "mean_3y": _mean_in_period("compounded_sales_growth_pct", "3Y"),
    "mean_5y": _mean_in_period("compounded_sales_growth_pct", "5Y"),
    "mean_10y": _mean_in_period("compounded_sales_growth_pct", "10Y"),
    "mean_ttm_roe": _mean_in_period("roe_pct", "TTM"),
}
# Computed from each group's latest scoring run.
SCORE_TOTALS = {
    "best_score": "max(overall_score)",
    "excellent_rows": "count_if(label_in_run = 'EXCELLENT')",
    "ailing_rows": "count_if(label_in_run IN ('WEAK', 'POOR'))",
}


class Measure(NamedTuple):
    """A SQL formula over the totals above, and the source tables it depends on.

    A formula may also reference `prior_revenue` and `prior_profit` (previous fiscal year) and
    `last_leverage` (mean debt-to-equity ratio of the latest year with a balance sheet).
    """

    formula: str
    tables: set[str]


MEASURES = {
    # Revenue and growth
    "total_revenue": Measure("double(revenue)", {PROFIT}),
    "total_net_profit": Measure("double(profit)", {PROFIT}),
    "avg_opm": Measure(safe_divide("opm_sum", "opm_count"), {PROFIT}),
    "revenue_yoy_pct": Measure(percent_change("revenue", "prior_revenue"), {PROFIT}),
    "profit_yoy_pct": Measure(percent_change("profit", "prior_profit"), {PROFIT}),
    "sales_cagr_3y": Measure("mean_3y", {GROWTH}),
    "sales_cagr_5y": Measure("mean_5y", {GROWTH}),
    "sales_cagr_10y": Measure("mean_10y", {GROWTH}),
    # Profitability
    "net_margin_pct": Measure(percent("profit", "revenue"), {PROFIT}),
    "avg_roe": Measure("mean_roe", {COMPANY}),
    "roe_last_year": Measure("mean_ttm_roe", {GROWTH}),
    "interest_coverage": Measure(
        safe_divide("operating_result", "interest_paid"), {PROFIT}
    ),
    "expense_ratio_pct": Measure(percent("costs", "revenue"), {PROFIT}),
    # Balance sheet
    "avg_debt_to_equity": Measure(
        "try_divide(leverage_sum, leverage_count)", {BALANCE}
    ),
    "latest_debt_to_equity": Measure("last_leverage", {BALANCE}),
    "total_borrowings": Measure("double(debt)", {BALANCE}),
    "equity_ratio": Measure(safe_divide("equity", "assets"), {BALANCE}),
    "debt_flag": Measure(
        f"CASE {exceeds('0.1', 'last_leverage')}"
        " WHEN true THEN 'Debt Free' WHEN false THEN 'Has Debt' END",
        {BALANCE},
    ),
    # Cash flow
    "free_cash_flow": Measure(
        "double(coalesce(operating_cash + investing_cash, operating_cash, investing_cash))",
        {CASH},
    ),
    "cash_conversion": Measure(safe_divide("operating_cash", "profit"), {CASH, PROFIT}),
    "positive_fcf_rows": Measure("coalesce(cash_positive_rows, 0)", {CASH}),
    # Dividends
    "avg_payout": Measure(safe_divide("payout_sum", "payout_count"), {PROFIT}),
    "consistent_payer": Measure(
        "if(paying_rows >= 0.8 * profit_rows, 'Yes', 'No')", {PROFIT}
    ),
    # Health
    "latest_health_score": Measure("best_score", {SCORE}),
    "health_label": Measure(health_label("best_score"), {SCORE}),
    "health_color": Measure(label_color(health_label("best_score")), {SCORE}),
    "excellent_companies": Measure("coalesce(excellent_rows, 0)", {SCORE}),
    "companies_needing_attention": Measure("coalesce(ailing_rows, 0)", {SCORE}),
}

# The number of listed companies. Requesting it also returns rows for groups with no fact records.
COMPANY_COUNT = {"companies": Measure("company_rows", {COMPANY})}
