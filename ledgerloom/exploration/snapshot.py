"""Latest non-null metrics per symbol, and the cross-sectional views built on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.ratios import RATIOS
from ledgerloom.functions.sql import (
    with_columns,
    explode_records,
    case_when,
    to_aliased_columns,
    select_columns,
)
from ledgerloom.operators.frames import unpivot_numeric, union_all, with_totals
from ledgerloom.operators.ranking import (
    column_medians,
    with_row_number,
    quantile,
    top_n_rows,
)
from ledgerloom.operators.series import (
    with_time_position,
    latest,
    aggregate_by_symbol,
    outer_join_on_symbol,
    value_where,
)
from ledgerloom.schemas import STATEMENTS, Export
from ledgerloom.session import checkpoint
from ledgerloom.warehouse.market import Market

KEY_METRICS = (
    "sales",
    "operating_profit",
    "net_profit",
    "opm_percentage",
    "eps",
    "dividend_payout",
    "net_profit_margin_pct",
    "interest_coverage",
    "borrowings",
    "total_assets",
    "debt_to_equity",
    "equity_ratio",
    "operating_activity",
    "free_cash_flow",
)
SECTOR_METRICS = ("opm_percentage", "net_profit_margin_pct", "sales", "debt_to_equity")


def get_latest_statement_values(dated_df: DataFrame, statement: Export) -> DataFrame:
    """Return the latest non-null value of each numeric column and ratio of a statement, per symbol.

    Columns are aggregated independently, so one row may mix periods. `<statement>_year` is the
    symbol's latest fiscal year. Spark prunes unused columns, so they are never computed.
    """
    agg_exprs = {
        name: f"double({latest(name)})"
        for name in (*statement.numbers, *RATIOS[statement])
    }
    agg_exprs[f"{statement.name}_year"] = "max(fiscal_year)"
    return aggregate_by_symbol(with_time_position(dated_df), **agg_exprs)


def get_latest_values(
    market: Market, statements: Sequence[Export] = STATEMENTS
) -> DataFrame:
    """Outer join the `get_latest_statement_values` results of several statements on symbol."""
    return outer_join_on_symbol(
        get_latest_statement_values(market.dated(s), s) for s in statements
    )


def select_key_metrics(latest_df: DataFrame) -> DataFrame:
    """Select the company snapshot columns from the output of `get_latest_values`."""
    year_columns = ", ".join(f"{statement.name}_year" for statement in STATEMENTS)
    return latest_df.selectExpr(
        "symbol", f"greatest({year_columns}) AS last_fiscal_year", *KEY_METRICS
    )


def extremes(
    latest_df: DataFrame, companies_df: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top and bottom `count` symbols by sales, profit, margin and return on equity."""
    metrics_df = union_all(
        [
            unpivot_numeric(
                latest_df, ["symbol"], ["sales", "net_profit", "opm_percentage"]
            ),
            unpivot_numeric(companies_df, ["symbol"], ["roe_percentage"]),
        ]
    )
    sides_expr = explode_records(
        [{"side": "'top'", "rank": "-value"}, {"side": "'bottom'", "rank": "value"}]
    )
    exploded_df = metrics_df.filter("value IS NOT NULL").selectExpr("*", sides_expr)
    ranked_df = top_n_rows(
        exploded_df, ["rank", "symbol"], count, by=["metric", "side"]
    )
    return select_columns(
        ranked_df, "metric", "side", "position", "symbol", metric_value="value"
    )


def compute_sector_medians(latest_df: DataFrame, sectors_df: DataFrame) -> DataFrame:
    """Compute the exact median per sector and metric. Sectors with only null values are retained."""
    joined_df = sectors_df.join(
        latest_df.select("symbol", *SECTOR_METRICS), "symbol", "left"
    )
    unpivoted_df = unpivot_numeric(
        checkpoint(joined_df), ["sector", "symbol"], SECTOR_METRICS
    )
    group_keys = ["sector", "metric", "known"]
    ranked_df = with_row_number(
        with_columns(unpivoted_df, known="value IS NOT NULL"),
        ["value", "symbol"],
        group_keys,
    )
    masked_df = with_columns(ranked_df, group_size="if(known, group_size, NULL)")
    return masked_df.groupBy("sector", "metric").agg(
        *to_aliased_columns(companies="count(value)", median=quantile("value", 0.5))
    )


def quadrants(latest_df: DataFrame, sectors_df: DataFrame) -> DataFrame:
    """Assign symbols to quadrants by the market's median operating margin and debt to equity."""
    metrics = {"median_opm": "opm_percentage", "median_de": "debt_to_equity"}
    metrics_df = checkpoint(latest_df.select("symbol", *metrics.values()).dropna())
    medians_df = column_medians(metrics_df, metrics.values(), "symbol")
    pivot_exprs = {
        name: value_where("median", f"metric = '{m}'") for name, m in metrics.items()
    }
    return select_columns(
        with_totals(
            metrics_df.join(sectors_df, "symbol", "left"),
            medians_df.agg(*to_aliased_columns(**pivot_exprs)),
        ),
        "symbol",
        "sector",
        *metrics.values(),
        *metrics,
        high_margin="opm_percentage > median_opm",
        high_debt="debt_to_equity > median_de",
    )


def classify_interest_coverage_risk(latest_df: DataFrame) -> DataFrame:
    """Rank symbols by interest coverage ratio and assign each a risk class."""
    coverage_df = checkpoint(
        latest_df.select("symbol", "interest_coverage", "debt_to_equity")
    )
    order_by = [F.desc("interest_coverage"), "symbol"]
    risk_branches = {
        "interest_coverage > 5": "'Safe'",
        "interest_coverage > 2": "'Watch'",
    }
    return select_columns(
        with_row_number(coverage_df.filter("interest_coverage IS NOT NULL"), order_by),
        "symbol",
        "interest_coverage",
        risk=case_when(risk_branches, otherwise="'High Risk'"),
        coverage_rank="position",
        below_two="interest_coverage < 2",
        debt_to_equity="debt_to_equity",
        high_debt="debt_to_equity >= 2",
    )
