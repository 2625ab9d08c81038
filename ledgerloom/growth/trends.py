"""Classify recent sales and profit trends as up, flat or down."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import round_half_up
from ledgerloom.functions.sql import (
    with_columns,
    explode_records,
    literal,
    select_columns,
)
from ledgerloom.operators.frames import count_by_value
from ledgerloom.operators.series import (
    OVER_SYMBOL,
    with_time_position,
    aggregate_by_symbol,
    slope,
    slope_percent,
)
from ledgerloom.schemas import PROFIT_LOSS
from ledgerloom.session import run_concurrently
from ledgerloom.sources.store import Store
from ledgerloom.warehouse.market import Market
from ledgerloom.warehouse.model import FACT_TREND_LABELS

TREND_YEARS = 5
FLAT_THRESHOLD_PCT = 5
TREND_METRICS = {"sales_trend": "sales", "profit_trend": "net_profit"}


def _filter_recent_years(dated_df: DataFrame) -> DataFrame:
    """Keep the last `TREND_YEARS` fiscal years, relative to each symbol's own latest year."""
    df = with_columns(
        with_time_position(dated_df), last_year=f"max(fiscal_year) {OVER_SYMBOL}"
    )
    return df.filter(f"fiscal_year > last_year - {TREND_YEARS}")


def _classify_direction(slope_pct: str) -> str:
    exceeds_threshold = f"abs({slope_pct}) > {FLAT_THRESHOLD_PCT}"
    return f"if({exceeds_threshold}, if({slope_pct} > 0, 'UP', 'DOWN'), 'FLAT')"


def label_trends(market: Market, run_date: date) -> DataFrame:
    """Label the sales and profit trends of each listed company with at least two recent rows."""
    fit_exprs = {
        metric: f"struct({slope(column)} AS slope, {slope_percent(column)} AS pct)"
        for metric, column in TREND_METRICS.items()
    }
    fits_df = aggregate_by_symbol(
        _filter_recent_years(market.listed(market.dated(PROFIT_LOSS))),
        n="count(*)",
        **fit_exprs,
    )
    unpivot_expr = explode_records(
        {"metric": literal(metric), "fit": metric} for metric in TREND_METRICS
    )
    return select_columns(
        fits_df.filter("n > 1").selectExpr("symbol", unpivot_expr),
        "symbol",
        "metric",
        slope=round_half_up("fit.slope", 2),
        slope_pct=round_half_up("fit.pct", 2),
        trend=_classify_direction("fit.pct"),
        computed_at=literal(run_date),
    )


def refresh_trend_labels(store: Store, market: Market, run_date: date) -> DataFrame:
    """Overwrite the stored trend table unless there are no new labels, and return the new labels."""
    table = store.table(FACT_TREND_LABELS)
    rows_written = table.replace(label_trends(market, run_date), unless_empty=True)
    store.report("trend_labels", rows=rows_written)
    return table.read() if rows_written else table.read().limit(0)


def classify_revenue_trends(dated_df: DataFrame) -> DataFrame:
    """Classify each symbol's recent sales trend and compute the R-squared of the linear fit."""
    fits_df = aggregate_by_symbol(
        _filter_recent_years(dated_df),
        n="count(*)",
        fitted=f"coalesce({slope('sales')}, 0)",
        pct=slope_percent("sales"),
        variance="var_pop(coalesce(sales, 0))",
    )
    r_squared = (
        "if(fitted = 0, 0, try_divide(pow(fitted, 2) * (n * n - 1) / 12, variance))"
    )
    return select_columns(
        fits_df,
        "symbol",
        slope=round_half_up("fitted", 2),
        slope_pct=f"if(n > 1, {round_half_up('pct', 2)}, NULL)",
        r2=f"if(n > 1, {round_half_up(r_squared, 3)}, NULL)",
        trend=f"if(n > 1, {_classify_direction('pct')}, 'INSUFFICIENT_DATA')",
    )


def publish_revenue_trends(store: Store, trends_df: DataFrame, top_n: int = 15) -> None:
    """Export the trends as CSV, and report the count per class and the `top_n` steepest uptrends."""
    uptrends_df = trends_df.filter("trend = 'UP'").orderBy(
        F.desc("slope_pct"), "symbol"
    )
    _, class_counts, top_slopes = run_concurrently(
        store.spark,
        [
            lambda: store.publish("revenue_trends", trends_df, "csv"),
            lambda: count_by_value(trends_df, "trend"),
            lambda: dict(uptrends_df.select("symbol", "slope_pct").take(top_n)),
        ],
    )
    store.report(
        "revenue_trends", symbols_per_class=class_counts, steepest_up=top_slopes
    )
