"""Entry points that run a stream over all available files and return the stored table.

Later calls on the same store process only the files that have arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import COMPANIES, PRICE_QUOTES, PROFIT_LOSS
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.store import Store
from ledgerloom.streaming import quotes, statements
from ledgerloom.warehouse.backlog import MergeOnReadTable
from ledgerloom.warehouse.cleaning import clean_delivery
from ledgerloom.warehouse.load import load_tables
from ledgerloom.warehouse.model import DIM_COMPANY
from ledgerloom.warehouse.prices import get_price_table

# Additional files are split across micro-batches, so completed batches survive an interruption.
MAX_FILES_PER_BATCH = 1000


def stream_price_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the quote feed into the price table, keeping the most recently fetched close."""
    store = Store(spark, store_dir)
    delivery = Delivery(spark, data_dir)
    quotes.start_price_stream(
        store, delivery.stream(PRICE_QUOTES, batch_files)
    ).awaitTermination()
    return get_price_table(store).read().drop("fetched_at")


def stream_daily_quote_stats(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily quote statistics per ticker, counting late quotes separately."""
    store = Store(spark, store_dir)
    delivery = Delivery(spark, data_dir)
    query = quotes.start_quote_stats_stream(
        store, delivery.stream(PRICE_QUOTES, batch_files)
    )
    query.awaitTermination()
    return MergeOnReadTable(store, quotes.DAILY_QUOTE_STATS).read()


def stream_closed_quote_days(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Finalize daily quote statistics a week after each day, and quarantine quotes that arrive later."""
    store = Store(spark, store_dir)
    delivery = Delivery(spark, data_dir)
    query = quotes.start_closed_days_stream(
        store, delivery.stream(PRICE_QUOTES, batch_files)
    )
    query.awaitTermination()
    return store.read(quotes.CLOSED_QUOTE_DAYS)


def stream_anomaly_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Update profit and loss facts and their anomaly flags as restatements arrive.

    The company master is loaded from the delivery only if the company dimension is empty.
    """
    store = Store(spark, store_dir)
    delivery = Delivery(spark, data_dir)
    if not store.table(DIM_COMPANY).count():
        load_tables(store, clean_delivery(delivery), [COMPANIES])
    query = statements.start_statement_stream(
        store, delivery.stream(PROFIT_LOSS, batch_files)
    )
    query.awaitTermination()
    return statements.read_live_flags(store)
