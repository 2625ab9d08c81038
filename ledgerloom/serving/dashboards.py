"""Datasets for the company, growth, debt and dividend dashboards.

The dashboards show every current row, with TTM last, and display most null amounts as 0.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.display import format_rupees
from ledgerloom.functions.numeric import percent_change, safe_divide, round_half_up
from ledgerloom.functions.periods import TIME_ORDER
from ledgerloom.functions.ratios import EQUITY
from ledgerloom.functions.sql import (
    with_columns,
    explode_records,
    case_when,
    literal,
    select_columns,
)
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.histogram import range_count_exprs
from ledgerloom.operators.merge import latest_per_key
from ledgerloom.operators.ranking import top_n_rows
from ledgerloom.operators.series import (
    OVER_TIME,
    with_time_position,
    aggregate_by_symbol,
)
from ledgerloom.schemas import BALANCE_SHEET, CASH_FLOW, PROFIT_LOSS, STATEMENTS, Export
from ledgerloom.session import checkpoint
from ledgerloom.warehouse.market import Market

RECENT_PERIODS = 7
PAYOUT_CAP = 200
MAX_CHARTED_DEBT_RATIO = 20
DEBT_RATIO_EDGES = (0, 0.5, 1, 1.5, 2, 3, 5, 10, 999)
PAYOUT_EDGES = (0, 20, 40, 60, 80, 101)

_TIMELINE_COLUMNS = ("symbol", "year_label", "position")


class TopNSpec(NamedTuple):
    """A top-N panel listing the `length` companies with the highest or lowest non-null `amount`."""

    amount: str
    length: int
    highest: bool = True


def _statement_timeline(
    market: Market, statement: Export, cash_amount: str | None = None
) -> DataFrame:
    """Return a statement with time positions, optionally joining a cash flow column by period.

    The `cash_amount` column is null only when there is no matching cash flow row.
    """
    df = market.current(statement)
    if cash_amount:
        join_keys = ["symbol", "year_label"]
        cash_flow_df = (
            market.current(CASH_FLOW).select(*join_keys, cash_amount).fillna(0)
        )
        # Both sides are already partitioned by the join keys, so a sort-merge join needs no shuffle.
        df = df.join(cash_flow_df.hint("merge"), join_keys, "left")
    # Use an inner join: Spark would push a semi join below the sort-merge join and defeat that
    # optimization.
    return with_time_position(df.join(market.companies.select("symbol"), "symbol"))


def _period_growth_expr(column: str) -> str:
    previous = f"lag(coalesce({column}, 0)) {OVER_TIME}"
    pct_change = percent_change(f"coalesce({column}, 0)", previous)
    return f"if({previous} > 0, {round_half_up(pct_change, 1)}, NULL)"


def _with_growth(df: DataFrame) -> DataFrame:
    return with_columns(
        df,
        sales_growth_pct=_period_growth_expr("sales"),
        profit_growth_pct=_period_growth_expr("net_profit"),
    )


def deep_dive_timeline(market: Market) -> DataFrame:
    """Return each company's sales, growth and cash conversion by period."""
    df = _with_growth(
        _statement_timeline(market, PROFIT_LOSS, cash_amount="operating_activity")
    )
    df = with_columns(df, sold="coalesce(sales, 0)", earned="coalesce(net_profit, 0)")
    conversion_expr = round_half_up(safe_divide("operating_activity", "earned"), 2)
    return select_columns(
        df,
        *_TIMELINE_COLUMNS,
        recent=f"age < {RECENT_PERIODS}",
        sales="double(sold)",
        net_profit="double(earned)",
        sales_growth_pct="sales_growth_pct",
        profit_growth_pct="profit_growth_pct",
        cash_conversion=f"if(operating_activity IS NULL, NULL, coalesce({conversion_expr}, 0))",
        sales_display=format_rupees("sold"),
    )


def growth_and_margins(market: Market) -> DataFrame:
    """Return each company's growth and margins by period. Missing margins stay null."""
    return select_columns(
        _with_growth(_statement_timeline(market, PROFIT_LOSS)),
        *_TIMELINE_COLUMNS,
        "sales_growth_pct",
        "profit_growth_pct",
        opm_pct="double(opm_percentage)",
        net_margin_pct=round_half_up("net_profit_margin_pct", 2),
        expense_ratio_pct=round_half_up("expense_ratio_pct", 2),
    )


def debt_timeline(market: Market) -> DataFrame:
    """Return each company's borrowings, net worth and financing cash flow by period."""
    leverage_classes = {
        "coalesce(borrowings, 0) = 0": "'Debt Free'",
        "coalesce(debt_to_equity, 0) < 1": "'Low leverage'",
    }
    return select_columns(
        _statement_timeline(market, BALANCE_SHEET, cash_amount="financing_activity"),
        *_TIMELINE_COLUMNS,
        borrowings="double(coalesce(borrowings, 0))",
        reserves="double(coalesce(reserves, 0))",
        net_worth=f"double({EQUITY})",
        debt_to_equity="coalesce(debt_to_equity, 0)",
        leverage_class=case_when(leverage_classes, otherwise="'High leverage'"),
        financing_activity="double(financing_activity)",
    )


def payout_timeline(market: Market) -> DataFrame:
    """Return each company's payout and EPS by period, capping payout so outliers don't skew charts."""
    capped_payout = (
        f"double(if(dividend_payout > {PAYOUT_CAP}, {PAYOUT_CAP}, dividend_payout))"
    )
    return select_columns(
        _statement_timeline(market, PROFIT_LOSS),
        *_TIMELINE_COLUMNS,
        payout_pct=capped_payout,
        eps="double(eps)",
    )


def _latest_row_per_symbol(
    market: Market, statement: Export, *columns: str
) -> DataFrame:
    """Return the given columns of each symbol's latest row, even if it has irregular periods."""
    df = market.current(statement).select("symbol", *TIME_ORDER, *columns)
    return latest_per_key(df, ["symbol"], TIME_ORDER)


def _reporting_company_metrics(
    market: Market, latest_df: DataFrame, **metric_exprs: str
) -> DataFrame:
    """Left-join `latest_df` to the listed companies with any dated row and select the metrics."""
    years_df = union_all(
        market.entries(s).select("symbol", "fiscal_year") for s in STATEMENTS
    )
    reporting_df = aggregate_by_symbol(years_df, last_year="max(fiscal_year)").dropna()
    companies = market.listed(reporting_df).join(latest_df, "symbol", "left")
    return checkpoint(select_columns(companies, "symbol", **metric_exprs))


def _build_panels(
    companies: DataFrame,
    agg_panels: Mapping[str, Sequence[str]],
    top_n_panels: Mapping[str, TopNSpec],
) -> DataFrame:
    """Build a long-format dashboard from aggregate panels and top-N company panels."""
    agg_records = [
        {
            "panel": literal(panel),
            "position": str(position),
            "amount": f"double({agg_expr})",
        }
        for panel, agg_exprs in agg_panels.items()
        for position, agg_expr in enumerate(agg_exprs, start=1)
    ]
    top_n_expr = explode_records(
        {
            "panel": literal(panel),
            "amount": f"double({spec.amount})",
            "sign": "-1" if spec.highest else "1",
            "length": str(spec.length),
        }
        for panel, spec in top_n_panels.items()
    )
    candidates_df = companies.selectExpr("symbol", top_n_expr).filter(
        "amount IS NOT NULL"
    )
    max_length = max(spec.length for spec in top_n_panels.values())
    ranked_df = top_n_rows(
        candidates_df, [F.expr("sign * amount"), "symbol"], max_length, ["panel"]
    )
    panels_df = union_all(
        [
            ranked_df.filter("position <= length"),
            companies.selectExpr(explode_records(agg_records)),
        ]
    )
    return panels_df.select("panel", "position", "symbol", "amount")


def debt_dashboard(market: Market) -> DataFrame:
    """Return summary counts, a debt-to-equity histogram, and the most and least indebted companies."""
    latest_df = _latest_row_per_symbol(
        market, BALANCE_SHEET, "borrowings", "debt_to_equity"
    )
    companies = _reporting_company_metrics(
        market, latest_df, debt="borrowings", ratio="coalesce(debt_to_equity, 0)"
    )
    agg_panels = {
        "counts": [
            "count_if(ratio < 0.1)",
            "count_if(ratio < 1)",
            "count_if(ratio >= 2)",
        ],
        "bins": range_count_exprs("ratio", DEBT_RATIO_EDGES),
    }
    top_n_panels = {
        "top_borrowers": TopNSpec("if(debt > 0, debt, NULL)", 15),
        "lowest_de": TopNSpec("if(ratio >= 0, ratio, NULL)", 12, highest=False),
        "highest_de": TopNSpec("ratio", 40),
    }
    return _build_panels(companies, agg_panels, top_n_panels)


def debt_vs_health(market: Market, scored_df: DataFrame) -> DataFrame:
    """Return a scatter point per scored company whose latest debt-to-equity is in the chart range."""
    latest_df = _latest_row_per_symbol(market, BALANCE_SHEET, "debt_to_equity")
    indebted_df = latest_df.filter(
        f"debt_to_equity > 0 AND debt_to_equity < {MAX_CHARTED_DEBT_RATIO}"
    )
    return select_columns(
        scored_df.join(indebted_df, "symbol"),
        "symbol",
        "company_name",
        "sector",
        debt_to_equity=round_half_up("debt_to_equity", 2),
        health_score=round_half_up("overall_score", 1),
        health_label="health_label",
    )


def dividend_dashboard(market: Market) -> DataFrame:
    """Return headline metrics, a payout histogram and the companies with the highest payouts.

    The headline metrics are payer count, mean payout, high-payout count and non-payer count.
    """
    latest_df = _latest_row_per_symbol(market, PROFIT_LOSS, "dividend_payout")
    companies = _reporting_company_metrics(market, latest_df, payout="dividend_payout")
    agg_panels = {
        "headline": [
            "count_if(payout > 0)",
            "coalesce(avg(double(payout)), 0)",
            "count_if(payout > 60)",
            "count_if(coalesce(payout, 0) = 0)",
        ],
        "bins": range_count_exprs("payout", PAYOUT_EDGES),
    }
    return _build_panels(companies, agg_panels, {"top_payers": TopNSpec("payout", 20)})
