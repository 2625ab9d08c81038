"""Refresh, export, load and query the stored anomaly flags."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.anomalies.detectors import (
    Z_SCORE_METRICS,
    Z_SCORE_THRESHOLD,
    detect_isolation_forest_anomalies,
    detect_z_score_anomalies,
)
from ledgerloom.functions.cells import parse_int
from ledgerloom.functions.sql import with_columns, literal, select_columns
from ledgerloom.operators.frames import create_empty_df, union_all
from ledgerloom.operators.merge import latest_per_key
from ledgerloom.operators.ranking import SortOrder, top_n_rows
from ledgerloom.schemas import columns_of_type
from ledgerloom.sources.handover import load_export
from ledgerloom.sources.store import Store, TableSpec
from ledgerloom.warehouse.market import Market
from ledgerloom.warehouse.model import FACT_ANOMALY_FLAGS

Z_SCORE = "zscore"
ISOLATION_FOREST = "isolation_forest"
MULTI_METRIC = "multi-metric"
ALL_FLAGS_FEED = "(all)"
FEED_LIMIT = 200

# `fiscal_year` is a string because intermediate tools often rewrite it as a float, e.g. 2024.0.
FLAG_EXPORT = TableSpec(
    "published",
    "anomaly_flags",
    columns_of_type("string", "symbol", "fiscal_year", "metric")
    | {
        "z_score": "double",
        "direction": "string",
        "method": "string",
        "flagged_at": "date",
    }
    | {"year_label": "string", "sort_order": "int"},
    key=("symbol", "fiscal_year", "metric", "method"),
    file_format="csv",
)
_FEED_COLUMNS = (
    "fiscal_year",
    "metric",
    "z_score",
    "direction",
    "method",
    "flagged_at",
)


def with_run_metadata(flags_df: DataFrame, method: str, run_date: date) -> DataFrame:
    """Add columns for the detection method and the run date."""
    return with_columns(flags_df, method=literal(method), flagged_at=literal(run_date))


def refresh_z_score_flags(
    store: Store, market: Market, run_date: date, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Overwrite the stored z-score flags, unless nothing is flagged, and return the new flags."""
    table = store.table(FACT_ANOMALY_FLAGS)
    flags_df = with_run_metadata(
        market.listed(detect_z_score_anomalies(market, threshold=threshold)),
        Z_SCORE,
        run_date,
    )
    rows_written = table.replace(flags_df, [Z_SCORE], unless_empty=True)
    store.report("zscore_anomalies", rows=rows_written, threshold=threshold)
    return table.read([Z_SCORE] if rows_written else [])


def detect_flags(
    market: Market, run_date: date, method: str | None = None, metric: str | None = None
) -> DataFrame:
    """Return flags for all symbols, running only the detectors that match `method` and `metric`."""
    flag_dfs = [create_empty_df(market.spark, FACT_ANOMALY_FLAGS.columns)]
    selected_metrics = {
        s: [name for name in names if metric in (None, name)]
        for s, names in Z_SCORE_METRICS.items()
    }
    selected_metrics = {
        statement: names for statement, names in selected_metrics.items() if names
    }
    if method in (None, Z_SCORE) and selected_metrics:
        flag_dfs.append(
            with_run_metadata(
                detect_z_score_anomalies(market, selected_metrics), Z_SCORE, run_date
            )
        )
    if method in (None, ISOLATION_FOREST) and metric in (None, MULTI_METRIC):
        anomalies_df = detect_isolation_forest_anomalies(market).filter("is_anomaly")
        anomalies_df = select_columns(
            anomalies_df, "symbol", metric=literal(MULTI_METRIC), direction="'anomaly'"
        )
        flag_dfs.append(with_run_metadata(anomalies_df, ISOLATION_FOREST, run_date))
    return union_all(flag_dfs)


def export_flags(store: Store, market: Market, run_date: date) -> None:
    """Write both detectors' flags, for listed and unlisted symbols, to one CSV directory."""
    store.plain_folder(FLAG_EXPORT).replace(detect_flags(market, run_date))


def load_flags(store: Store, market: Market) -> None:
    """Overwrite all stored flags with the exported flags of listed companies.

    Flags are deduplicated by symbol, fiscal year, metric and method, keeping the latest period.
    """

    def clean_flags(flags_df: DataFrame) -> DataFrame:
        flags_df = with_columns(
            market.listed(flags_df), fiscal_year=parse_int("fiscal_year")
        )
        return latest_per_key(flags_df, FLAG_EXPORT.key, ["sort_order", "year_label"])

    load_export(store, FLAG_EXPORT, FACT_ANOMALY_FLAGS, clean_flags)


def newest_first_order() -> SortOrder:
    """Return the feed sort order: run date, then fiscal year, both descending."""
    return [
        F.desc("flagged_at"),
        F.desc("fiscal_year"),
        "symbol",
        "metric",
        "year_label",
        "method",
    ]


def filter_flags(
    flags_df: DataFrame,
    method: str | None = None,
    metric: str | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Return the flags that match all filters, ignoring filters that are None."""
    for column, value in {"method": method, "metric": metric, "symbol": symbol}.items():
        if value is not None:
            flags_df = flags_df.filter(F.col(column) == value)
    return flags_df


def get_latest_flags(flags_df: DataFrame, count: int = FEED_LIMIT) -> DataFrame:
    """Return the latest `count` flags, with their row number in `position`."""
    latest_df = top_n_rows(flags_df, newest_first_order(), count)
    return latest_df.select("position", "symbol", "year_label", *_FEED_COLUMNS)


def build_flag_feeds(flags_df: DataFrame, count: int = FEED_LIMIT) -> DataFrame:
    """Return the latest `count` flags for each `feed`: overall, per method and per metric."""
    feeds_df = with_columns(
        flags_df,
        feed=f"explode(array_distinct(array('{ALL_FLAGS_FEED}', method, metric)))",
    )
    latest_df = top_n_rows(feeds_df, newest_first_order(), count, by=["feed"])
    return latest_df.select("feed", "position", "symbol", *_FEED_COLUMNS)
