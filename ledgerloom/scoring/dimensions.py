"""The six dimensions of financial health, each scored from 0 to 100.

Each statement is aggregated once into a few metrics per company and run, and each score is an
expression over those metrics. All runs are scored in the same pass over the statements.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import DEFAULT_RUN_DATE
from ledgerloom.functions.numeric import (
    clip,
    percent,
    safe_divide,
    round_half_up,
    min_max_scale,
)
from ledgerloom.functions.sql import (
    with_columns,
    explode_records,
    literal,
    to_aliased_columns,
    select_columns,
)
from ledgerloom.operators.frames import create_local_df
from ledgerloom.operators.ranking import mean_percentile_rank
from ledgerloom.operators.series import (
    with_time_position,
    latest,
    slope,
    with_sales_growth,
)
from ledgerloom.schemas import BALANCE_SHEET, CASH_FLOW, PROFIT_LOSS, Export
from ledgerloom.session import checkpoint, run_concurrently
from ledgerloom.warehouse.market import Market


class ScoringRun(NamedTuple):
    """A scoring run over fiscal years up to and including `through_year`, or all years if None."""

    computed_on: date
    through_year: int | None = None


ScoringRuns = Sequence[ScoringRun]

DEFAULT_RUNS = (ScoringRun(DEFAULT_RUN_DATE),)
BACKFILL_YEARS = range(2020, 2025)
RUN_KEY = ["symbol", "computed_on"]
TREND_YEARS = 4
UNKNOWN_DEBT_TO_EQUITY = 5

# Columns of each statement required for scoring.
SCORING_METRICS = {
    PROFIT_LOSS: (
        "sales",
        "operating_profit",
        "net_profit",
        "dividend_payout",
        "net_profit_margin_pct",
        "interest_coverage",
    ),
    BALANCE_SHEET: ("debt_to_equity", "equity_ratio"),
    CASH_FLOW: ("operating_activity", "free_cash_flow"),
}

# Components of each score, as (weight, metric, value that scores 0, value that scores 100).
SCORE_COMPONENTS = {
    "profitability": (
        (0.4, "net_margin", -20, 40),
        (0.4, "operating_margin", -10, 50),
        (0.2, "coverage", 0, 30),
    ),
    "growth": ((0.5, "sales_growth", -5, 30), (0.5, "profit_growth", -10, 40)),
    "leverage": ((0.6, "-debt_to_equity", -10, 0), (0.4, "equity_ratio", 0, 1)),
    "cashflow": (
        (0.4, "operating_cash", -5000, 50000),
        (0.3, "free_cash", -10000, 40000),
        (0.3, "conversion", -2, 5),
    ),
    "dividend": ((0.6, "paying_periods", 0, 12), (0.4, "payout", 0, 80)),
    "trend": ((1.0, "percentile", 0, 100),),
}


def year_end_runs(fiscal_years: Iterable[int] = BACKFILL_YEARS) -> ScoringRuns:
    """Return one run per fiscal year, dated at year end and excluding later years."""
    return [ScoringRun(date(year, 3, 31), through_year=year) for year in fiscal_years]


def score(dimension: str) -> str:
    """Return SQL for a dimension's rounded score, null if the company lacks its statement."""
    terms = (
        f"{weight} * {min_max_scale(*scale_args)}"
        for weight, *scale_args in SCORE_COMPONENTS[dimension]
    )
    return round_half_up(" + ".join(terms), 2)


def with_dimension_score(
    metrics_df: DataFrame, dimension: str, *extra_columns: str
) -> DataFrame:
    """Select each company's score for one dimension, along with `extra_columns`."""
    return select_columns(
        metrics_df, "symbol", *extra_columns, **{f"{dimension}_score": score(dimension)}
    )


def _statement_history(market: Market, statement: Export) -> DataFrame:
    return with_time_position(market.listed(market.dated(statement)))


def _explode_by_run(df: DataFrame, runs: ScoringRuns) -> DataFrame:
    """Replicate each row for every run whose cutoff year includes it.

    Each run covers a prefix of the history, so backward-looking windows are valid for all runs.
    """
    cutoffs_expr = explode_records(
        {
            "computed_on": literal(run.computed_on),
            "through_year": literal(run.through_year),
        }
        for run in runs
    )
    return df.selectExpr("*", cutoffs_expr).filter(
        "coalesce(fiscal_year <= through_year, true)"
    )


def _latest_year_per_run(market: Market, runs: ScoringRuns) -> DataFrame:
    """Return, per run, the latest fiscal year with profit and loss data for any listed company.

    The warehouse is partitioned by year, so when no run has a cutoff, earlier partitions are
    scanned only if the latest one has no match.
    """

    def aggregate_latest_year(df: DataFrame) -> DataFrame:
        exploded_df = _explode_by_run(df, runs)
        per_company_df = market.listed(
            exploded_df.groupBy(RUN_KEY).agg(
                *to_aliased_columns(last_year="max(fiscal_year)")
            )
        )
        return per_company_df.groupBy("computed_on").agg(
            *to_aliased_columns(newest_year="max(last_year)")
        )

    if market.ordered:
        return aggregate_latest_year(market.dated(PROFIT_LOSS))
    entries_df = market.entries(PROFIT_LOSS)
    last_stored_year = market.last_stored_year(PROFIT_LOSS)
    if last_stored_year is not None and all(run.through_year is None for run in runs):
        latest_year_df = aggregate_latest_year(
            entries_df.filter(f"fiscal_year >= {last_stored_year}")
        )
        if rows := latest_year_df.collect():
            return create_local_df(market.spark, rows, dict(latest_year_df.dtypes))
    return aggregate_latest_year(entries_df)


def compute_profit_metrics(
    market: Market, runs: ScoringRuns = DEFAULT_RUNS, slopes: bool = False
) -> DataFrame:
    """Compute margin, growth and dividend metrics from the profit and loss statement.

    With `slopes`, also compute recent trend slopes, null for a company with no recent rows. This
    costs a second narrow scan, because "recent" is relative to the market-wide latest year.
    """
    df = _explode_by_run(
        with_sales_growth(_statement_history(market, PROFIT_LOSS)), runs
    )
    zero_base_growth = (
        "if(previous_sales = 0, sign(nullif(known_sales, 0)) * double('inf'), NULL)"
    )
    metric_exprs = {
        "net_margin": f"coalesce({latest('net_profit_margin_pct')}, 0)",
        "operating_margin": f"coalesce({percent(latest('operating_profit'), latest('sales'))}, 0)",
        "coverage": f"coalesce({latest('interest_coverage')}, 0)",
        "net_profit": latest("net_profit"),
        "mean_growth": f"coalesce(nanvl(avg(coalesce(growth_pct, {zero_base_growth})), 0), 0)",
        "paying_periods": "count_if(dividend_payout > 0)",
        "payout": f"coalesce(double({latest('dividend_payout')}), 0)",
    }
    if slopes:
        df = df.join(F.broadcast(_latest_year_per_run(market, runs)), "computed_on")
        df = with_columns(df, recent=f"fiscal_year > newest_year - {TREND_YEARS}")
        for name, column in (("sales_slope", "sales"), ("profit_slope", "net_profit")):
            metric_exprs[name] = (
                f"CASE WHEN count({column}) FILTER (WHERE recent) > 1"
                f" THEN {slope(column, where='recent')} WHEN bool_or(recent) THEN 0 END"
            )
    return df.groupBy(RUN_KEY).agg(*to_aliased_columns(**metric_exprs))


def compute_balance_metrics(
    market: Market, runs: ScoringRuns = DEFAULT_RUNS
) -> DataFrame:
    """Compute the latest debt-to-equity and equity ratios. Nulls default to high leverage."""
    debt_to_equity = f"coalesce({latest('debt_to_equity')}, {UNKNOWN_DEBT_TO_EQUITY})"
    equity_ratio = f"coalesce({latest('equity_ratio')}, 0)"
    df = _explode_by_run(_statement_history(market, BALANCE_SHEET), runs)
    return df.groupBy(RUN_KEY).agg(
        *to_aliased_columns(
            debt_to_equity=clip(debt_to_equity, 0, 10),
            equity_ratio=clip(equity_ratio, 0, 1),
        )
    )


def compute_cash_metrics(market: Market, runs: ScoringRuns = DEFAULT_RUNS) -> DataFrame:
    """Compute the latest operating and free cash flow."""
    df = _explode_by_run(_statement_history(market, CASH_FLOW), runs)
    return df.groupBy(RUN_KEY).agg(
        *to_aliased_columns(
            operating_cash=f"coalesce(double({latest('operating_activity')}), 0)",
            free_cash=f"double({latest('free_cash_flow')})",
        )
    )


def with_cash_conversion(metrics_df: DataFrame) -> DataFrame:
    """Add cash conversion (operating cash flow / net profit) to joined cash and profit metrics."""
    conversion = f"coalesce({safe_divide('operating_cash', 'net_profit')}, 0)"
    return with_columns(metrics_df, conversion=clip(conversion, -2, 5))


def with_growth(metrics_df: DataFrame, market: Market) -> DataFrame:
    """Add three-year CAGRs to profit metrics. Sales growth falls back to mean annual growth."""
    cagr_3y_df = select_columns(
        market.analysis.filter("period = '3Y'"),
        "symbol",
        stated_sales="double(compounded_sales_growth_pct)",
        stated_profit="double(compounded_profit_growth_pct)",
    )
    return with_columns(
        metrics_df.join(cagr_3y_df, "symbol", "left"),
        basis="if(stated_sales IS NULL, 'history', 'seller')",
        sales_growth="coalesce(stated_sales, mean_growth)",
        profit_growth="coalesce(stated_profit, 0)",
    ).drop("stated_sales", "stated_profit", "mean_growth")


def with_trend_percentile(metrics_df: DataFrame) -> DataFrame:
    """Add the mean percentile rank of each company's sales and profit slopes within its run."""
    metrics_df = checkpoint(metrics_df)
    recent_df = metrics_df.filter("sales_slope IS NOT NULL")
    ranks_df = mean_percentile_rank(
        recent_df, "symbol", ["sales_slope", "profit_slope"], ["computed_on"]
    )
    return metrics_df.join(ranks_df, RUN_KEY, "left")


def compute_scoring_metrics(
    market: Market, runs: ScoringRuns = DEFAULT_RUNS
) -> DataFrame:
    """Compute the inputs to all six scores for listed companies with a dated row in any statement.

    Ranking the slopes takes several steps, so the other two statements are aggregated concurrently.
    """

    def build_profit_metrics() -> DataFrame:
        return with_trend_percentile(
            with_growth(compute_profit_metrics(market, runs, slopes=True), market)
        )

    def build_balance_and_cash_metrics() -> DataFrame:
        balance_df = compute_balance_metrics(market, runs)
        cash_df = compute_cash_metrics(market, runs)
        return checkpoint(balance_df.join(cash_df, RUN_KEY, "full"))

    profit_df, balance_cash_df = run_concurrently(
        market.spark, [build_profit_metrics, build_balance_and_cash_metrics]
    )
    return with_cash_conversion(profit_df.join(balance_cash_df, RUN_KEY, "full"))
