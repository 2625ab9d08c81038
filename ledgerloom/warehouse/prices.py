"""Load one closing price per symbol and date from the quote feed and wide-format batches."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import with_columns, to_aliased_columns
from ledgerloom.operators.merge import latest_per_key, with_merge_action
from ledgerloom.schemas import PRICE_QUOTES
from ledgerloom.session import checkpoint, run_concurrently
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.store import Store
from ledgerloom.warehouse.backlog import MergeOnReadTable
from ledgerloom.warehouse.model import FACT_STOCK_PRICE

EXCHANGE_SUFFIX = ".NS"
LATEST_QUOTE_ORDER = ("fetched_at", "quote_id")

# The close must fit decimal(12,4) after rounding. Null, NaN and infinity all fail this condition.
VALID_QUOTE_CONDITION = (
    f"(ticker LIKE '_%{EXCHANGE_SUFFIX}' AND abs(close_price) < 99999999.99995D)"
)


def _deduplicate_closes(quotes_df: DataFrame, order_by: tuple[str, ...]) -> DataFrame:
    valid_df = quotes_df.filter(VALID_QUOTE_CONDITION).select(
        "ticker", "price_date", "close_price", *order_by
    )
    return with_columns(
        latest_per_key(valid_df, ["ticker", "price_date"], order_by),
        symbol=f"left(ticker, length(ticker) - {len(EXCHANGE_SUFFIX)})",
        close_price=f"CAST(close_price AS {FACT_STOCK_PRICE.columns['close_price']})",
    ).drop("ticker")


def get_latest_closes(quotes_df: DataFrame) -> DataFrame:
    """Return the latest valid quote per symbol and date. Invalid quotes never supersede it."""
    return _deduplicate_closes(quotes_df, LATEST_QUOTE_ORDER)


def get_price_table(store: Store) -> MergeOnReadTable:
    """Return the price table, including rows streamed in since the last compaction."""
    return MergeOnReadTable(store, FACT_STOCK_PRICE, LATEST_QUOTE_ORDER)


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read one close per symbol and date from a store's price table or a delivery's quote feed."""
    store = Store(spark, path)
    if store.table(FACT_STOCK_PRICE).exists():
        return get_price_table(store).read()
    return get_latest_closes(Delivery(spark, path).read(PRICE_QUOTES))


def unpivot_price_batches(batches_df: DataFrame) -> DataFrame:
    """Unpivot wide-format batches to one row per ticker, with null for a missing close."""
    exploded_df = batches_df.selectExpr(
        "*", "posexplode(tickers) AS (position, ticker)"
    )
    return with_columns(exploded_df, close_price="get(closes, position)").drop(
        "tickers", "closes"
    )


def _compute_coverage(quotes_df: DataFrame, group_column: str) -> dict[str, int]:
    """Count the groups (tickers or batches) with at least one valid quote and those with none."""
    groups_df = quotes_df.groupBy(group_column).agg(
        *to_aliased_columns(usable=f"count_if({VALID_QUOTE_CONDITION}) > 0")
    )
    counts_df = groups_df.agg(
        *to_aliased_columns(
            with_data="count_if(usable)", without_data="count_if(NOT usable)"
        )
    )
    return counts_df.first().asDict()


def load_prices(store: Store, quotes_df: DataFrame) -> None:
    """Upsert closes fetched more recently than the stored ones and report ticker coverage."""
    table = get_price_table(store).folded()
    closes_df = get_latest_closes(quotes_df)
    write_stats, ticker_coverage = run_concurrently(
        store.spark,
        [
            lambda: table.upsert(closes_df, LATEST_QUOTE_ORDER),
            lambda: _compute_coverage(quotes_df, "ticker"),
        ],
    )
    store.report(
        FACT_STOCK_PRICE.name, **write_stats._asdict(), tickers=ticker_coverage
    )


def merge_price_batches(store: Store, batches_df: DataFrame) -> DataFrame:
    """Merge wide-format batches into the price table and return it with each row's merge `action`.

    A batch that failed to download has no valid close; it is counted but does not block the merge.
    """
    table = get_price_table(store).folded()
    before_df = table.read()
    quotes_df = unpivot_price_batches(batches_df)
    updates_df = _deduplicate_closes(quotes_df, ("fetched_at", "batch_id", "position"))
    updates_df = checkpoint(with_columns(updates_df, quote_id="bigint(NULL)"))
    write_stats, ticker_coverage, batch_coverage = run_concurrently(
        store.spark,
        [
            lambda: table.upsert(updates_df),
            lambda: _compute_coverage(quotes_df.filter("ticker IS NOT NULL"), "ticker"),
            lambda: _compute_coverage(quotes_df, "batch_id"),
        ],
    )
    store.report(
        "price_batch_merge",
        **write_stats._asdict(),
        tickers=ticker_coverage,
        batches=batch_coverage,
    )
    return with_merge_action(table.read(), before_df, updates_df, table.spec.key)
