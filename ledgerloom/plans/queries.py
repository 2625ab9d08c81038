"""Entry points for the scheduled jobs. Rerunning an interrupted job resumes it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import DEFAULT_RUN_DATE
from ledgerloom.plans import jobs, summaries
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.store import Store
from ledgerloom.warehouse.market import open_market
from ledgerloom.warehouse.model import FACT_SCORES


def _read_run_scores(store: Store, run_date: date) -> DataFrame:
    return store.table(FACT_SCORES).read([run_date.isoformat()])


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run the nightly pipeline from raw exports to scores and insights, and summarise by company."""
    store = Store(spark, store_dir)
    jobs.run_nightly(store, Delivery(spark, data_dir), run_date)
    return summaries.company_inventory(store, _read_run_scores(store, run_date))


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Refresh the stored anomaly flags and trend labels, and summarise them by company.

    A statement is loaded from the delivery only if it is missing from the warehouse.
    """
    store = Store(spark, store_dir)
    jobs.run_weekly(store, Delivery(spark, data_dir), run_date)
    return summaries.flags_and_trends(store)


def research_refresh(
    spark: SparkSession,
    clean_dir: str,
    store_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Find anomalies and peers in a clean layer, load them into a warehouse, and summarise them."""
    store = Store(spark, store_dir)
    jobs.run_research(store, open_market(spark, clean_dir), run_date)
    return summaries.flags_and_peers(store)


def warehouse_redelivery(
    spark: SparkSession, data_dir: str, store_dir: str, run_date: date
) -> DataFrame:
    """Apply updated spreadsheets to an existing warehouse, rescore it, and summarise the changes."""
    store = Store(spark, store_dir)
    jobs.run_redelivery(store, Delivery(spark, data_dir), run_date)
    return summaries.changes_and_scores(store, run_date)


def rebuild_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Rebuild the warehouse from spreadsheets, and return growth and health scores by company."""
    store = Store(spark, store_dir)
    jobs.run_workbook_rebuild(store, Delivery(spark, data_dir), run_date)
    return summaries.growth_and_health(store, _read_run_scores(store, run_date))


def rebuild_from_sql_dumps(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Rebuild the warehouse from SQL dumps, and return growth and health scores by company."""
    store = Store(spark, store_dir)
    jobs.run_dump_rebuild(store, Delivery(spark, data_dir), run_date)
    return summaries.growth_and_health(store, _read_run_scores(store, run_date))
