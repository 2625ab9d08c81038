"""Entry points that detect, store and serve anomalies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import DEFAULT_RUN_DATE
from ledgerloom.anomalies import detectors, flags
from ledgerloom.functions.sql import to_aliased_columns
from ledgerloom.session import checkpoint
from ledgerloom.sources.store import Store
from ledgerloom.warehouse.market import open_market
from ledgerloom.warehouse.model import FACT_ANOMALY_FLAGS


def zscore_anomalies(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    threshold: float = detectors.Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Flag and store the periods that are z-score outliers within a company's own history."""
    market = open_market(spark, data_dir)
    return flags.refresh_z_score_flags(
        Store(spark, store_dir), market, run_date, threshold
    )


def isolation_forest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the 10% of symbols with the most anomalous overall financial profile."""
    return detectors.detect_isolation_forest_anomalies(open_market(spark, data_dir))


def anomaly_flags_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Export the flags of both detectors as CSV and load them into the warehouse."""
    store = Store(spark, store_dir)
    market = open_market(spark, data_dir)
    flags.export_flags(store, market, run_date)
    flags.load_flags(store, market)
    stored_df = store.read(FACT_ANOMALY_FLAGS)
    return stored_df.select(
        *flags.FLAG_EXPORT.key, "z_score", "direction", "flagged_at"
    )


def anomaly_method_overlap(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare the two detectors per symbol and report the counts flagged by each and by both."""
    market = open_market(spark, data_dir)
    z_score_flags_df = detectors.detect_z_score_anomalies(market)
    forest_scores_df = detectors.detect_isolation_forest_anomalies(market)
    overlap_df = checkpoint(
        detectors.compare_detectors(z_score_flags_df, forest_scores_df)
    )
    count_cols = to_aliased_columns(
        zscore="count_if(zscore_flags > 0)",
        isolation_forest="count_if(forest_flag)",
        both="count_if(verdict = 'both')",
    )
    Store(spark, store_dir).report(
        "anomaly_overlap", **overlap_df.agg(*count_cols).first().asDict()
    )
    return overlap_df


def anomaly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales and profit history of the eight symbols with the most z-score flags."""
    return detectors.get_most_flagged_histories(open_market(spark, data_dir))


def anomaly_feed(
    spark: SparkSession,
    data_dir: str,
    method: str | None = flags.Z_SCORE,
    metric: str | None = "net_profit",
    symbol: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return the latest 200 flags for listed companies. Pass None to disable a filter.

    If `data_dir` is a store that contains flags, they are used without recomputation. Otherwise,
    only the detectors required by the filters are run.
    """
    flags_table = Store(spark, data_dir).table(FACT_ANOMALY_FLAGS)
    if flags_table.count():
        flags_df = flags_table.read()
    else:
        market = open_market(spark, data_dir)
        flags_df = market.listed(flags.detect_flags(market, run_date, method, metric))
    return flags.get_latest_flags(flags.filter_flags(flags_df, method, metric, symbol))


def stored_anomaly_feed(
    spark: SparkSession,
    store_dir: str,
    method: str | None = None,
    metric: str | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Return the latest stored flags with their original dates: overall, by method and by metric."""
    stored_df = Store(spark, store_dir).read(FACT_ANOMALY_FLAGS)
    return flags.build_flag_feeds(flags.filter_flags(stored_df, method, metric, symbol))
