"""Scheduled job definitions. Each stage reads the persisted output of the previous stage."""

from collections.abc import Callable
from contextlib import closing
from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.anomalies.detectors import FOREST_FEATURES, Z_SCORE_METRICS
from ledgerloom.anomalies.flags import export_flags, load_flags, refresh_z_score_flags
from ledgerloom.growth.refresh import refresh_analysis
from ledgerloom.growth.trends import refresh_trend_labels
from ledgerloom.operators.frames import count_by_value, create_empty_df
from ledgerloom.plans.stages import run_stages
from ledgerloom.schemas import (
    COMPANIES,
    PRICE_QUOTES,
    SECTOR_MAP,
    SHEET_ROWS,
    SQL_DUMPS,
    Export,
)
from ledgerloom.scoring.dimensions import ScoringRun
from ledgerloom.scoring.health import publish_scores, score_and_store_runs
from ledgerloom.scoring.insights import insights_from_scores, store_insights
from ledgerloom.similarity.features import MEAN_FEATURES
from ledgerloom.similarity.peers import export_peers, load_peers
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.dumps import extract_dumps
from ledgerloom.sources.raw import read_raw_layer
from ledgerloom.sources.store import Store
from ledgerloom.sources.workbooks import extract_workbooks
from ledgerloom.warehouse.clean_csv import read_clean_csv, write_clean_csv
from ledgerloom.warehouse.cleaning import (
    build_clean_layer,
    clean_delivery,
    cache_tables,
    read_clean_layer,
    write_clean_layer,
)
from ledgerloom.warehouse.held import CachedMarket
from ledgerloom.warehouse.load import load_tables, load_warehouse
from ledgerloom.warehouse.market import Market, StoredMarket
from ledgerloom.warehouse.model import (
    DIM_COMPANY,
    DIMENSIONS,
    FACT_SCORES,
    FACTS,
    STATEMENT_FACTS,
)
from ledgerloom.warehouse.prices import load_prices
from ledgerloom.warehouse.redelivery import load_redelivery, record_period_changes

# Columns of each statement required by the two anomaly detectors and the peer search.
RESEARCH_METRICS = {
    s: (*Z_SCORE_METRICS.get(s, ()), *FOREST_FEATURES[s], *MEAN_FEATURES[s].values())
    for s in STATEMENT_FACTS
}


def _score(store: Store, run_date: date) -> None:
    publish_scores(
        store, score_and_store_runs(store, StoredMarket(store), [ScoringRun(run_date)])
    )


def _generate_score_insights(store: Store, run_date: date) -> None:
    scores_df = store.table(FACT_SCORES).read([run_date.isoformat()])
    store_insights(store, insights_from_scores(scores_df))


def _report_row_counts(store: Store) -> None:
    counts = {spec.name: store.table(spec).count() for spec in DIMENSIONS + FACTS}
    store.report("row_counts", **counts)


def run_nightly(store: Store, delivery: Delivery, run_date: date) -> None:
    """Clean and load the delivered exports, compute health scores and generate insights."""
    sector_map = delivery.read(SECTOR_MAP, optional=True)
    stages = {
        "clean": lambda: write_clean_layer(store, delivery.read, sector_map),
        "load": lambda: load_warehouse(store, read_clean_layer(store)),
        "score": lambda: _score(store, run_date),
        "insights": lambda: _generate_score_insights(store, run_date),
    }
    run_stages(store, "nightly", run_date, stages)
    _report_row_counts(store)


def run_weekly(store: Store, delivery: Delivery, run_date: date) -> None:
    """Refresh the z-score flags and the trend labels from the stored statements."""

    def load_missing_statements() -> None:
        missing = [
            s for s in Z_SCORE_METRICS if not store.table(STATEMENT_FACTS[s]).count()
        ]
        if missing:
            load_tables(store, clean_delivery(delivery), [COMPANIES, *missing])

    stages = {
        "load": load_missing_statements,
        "anomalies": lambda: refresh_z_score_flags(
            store, StoredMarket(store), run_date
        ),
        "trends": lambda: refresh_trend_labels(store, StoredMarket(store), run_date),
    }
    run_stages(store, "weekly", run_date, stages)


def _require_warehouse(store: Store) -> None:
    if not store.table(DIM_COMPANY).exists():
        raise FileNotFoundError(f"No warehouse in {store.root.path}; load one first")


def run_research(store: Store, clean_market: Market, run_date: date) -> None:
    """Find anomalies and peers in the full clean layer, and load those for warehouse companies."""
    _require_warehouse(store)
    market = CachedMarket(clean_market, RESEARCH_METRICS)
    stages = {
        "anomalies": lambda: export_flags(store, market, run_date),
        "peers": lambda: export_peers(store, market),
        "load_flags": lambda: load_flags(store, StoredMarket(store)),
        "load_peers": lambda: load_peers(store, StoredMarket(store), run_date),
    }
    with closing(market):
        run_stages(store, "research", run_date, stages)
    _report_row_counts(store)
    store.report(
        "research",
        scores_per_label=count_by_value(store.read(FACT_SCORES), "health_label"),
    )


def run_redelivery(store: Store, delivery: Delivery, run_date: date) -> None:
    """Apply updated spreadsheets to an existing warehouse and rescore all companies.

    The delivery's raw and clean layers are staged separately, under `deliveries/<run date>`.
    """
    _require_warehouse(store)
    staging = Store(store.spark, (store.root / "deliveries" / str(run_date)).path)

    def read_extracted(export: Export) -> DataFrame:
        is_delivered = export.name in staging.last_report("workbook_extract")["rows"]
        return (
            read_raw_layer(staging, export)
            if is_delivered
            else create_empty_df(staging.spark, export.columns)
        )

    sector_map = delivery.read(SECTOR_MAP, optional=True)
    clean_layer = cache_tables(read_clean_csv(staging))
    stages = {
        "extract": lambda: extract_workbooks(
            staging, delivery.read(SHEET_ROWS), numbered=True
        ),
        "clean": lambda: write_clean_csv(
            staging, build_clean_layer(read_extracted, sector_map)
        ),
        "compare": lambda: record_period_changes(store, clean_layer),
        "load": lambda: load_redelivery(store, clean_layer),
        "score": lambda: _score(store, run_date),
        "insights": lambda: _generate_score_insights(store, run_date),
    }
    run_stages(store, "redelivery", run_date, stages)
    _report_row_counts(store)


def _rebuild(
    store: Store,
    delivery: Delivery,
    run_date: date,
    job_name: str,
    extract: Callable[[], object],
) -> None:
    def analyse() -> None:
        load_prices(store, delivery.read(PRICE_QUOTES, optional=True))
        refresh_analysis(store)

    sector_map = delivery.read(SECTOR_MAP, optional=True)
    stages = {
        "extract": extract,
        "clean": lambda: write_clean_layer(
            store, lambda e: read_raw_layer(store, e), sector_map
        ),
        "load": lambda: load_warehouse(store, read_clean_layer(store)),
        "analyse": analyse,
        "score": lambda: _score(store, run_date),
    }
    run_stages(store, job_name, run_date, stages)
    _report_row_counts(store)


def run_workbook_rebuild(store: Store, delivery: Delivery, run_date: date) -> None:
    """Extract from spreadsheets, clean, load, compute the growth analysis, then score."""

    def extract() -> None:
        extract_workbooks(store, delivery.read(SHEET_ROWS), numbered=True)

    _rebuild(store, delivery, run_date, "workbook_rebuild", extract)


def run_dump_rebuild(store: Store, delivery: Delivery, run_date: date) -> None:
    """Extract from SQL dumps, clean, load, compute the growth analysis, then score."""

    def extract() -> None:
        extract_dumps(store, delivery.read(SQL_DUMPS), numbered=True)

    _rebuild(store, delivery, run_date, "dump_rebuild", extract)
