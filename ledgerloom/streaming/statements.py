"""Stream profit and loss rows into the fact table and keep their anomaly flags up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.anomalies.detectors import Z_SCORE_METRICS, flag_z_score_outliers
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.series import aggregate_by_symbol
from ledgerloom.schemas import PROFIT_LOSS, to_ddl, columns_of_type
from ledgerloom.session import checkpoint
from ledgerloom.sources.store import Store, TableSpec
from ledgerloom.streaming.arrivals import start_foreach_batch_stream
from ledgerloom.warehouse.backlog import MergeOnReadTable
from ledgerloom.warehouse.cleaning import clean
from ledgerloom.warehouse.dimensions import load_years
from ledgerloom.warehouse.facts import build_statement_facts, get_statement_table
from ledgerloom.warehouse.market import StoredMarket

_FLAG_FIELDS = columns_of_type("string", "year_label", "metric") | {
    "source_id": "bigint"
}
_FLAG_FIELDS |= {"z_score": "double", "direction": "string"}
# Store all of a company's flags in one row, so that an upsert also removes stale flags.
LIVE_FLAGS = TableSpec(
    "feed",
    "live_anomaly_flags",
    {"symbol": "string", "flags": f"array<struct<{to_ddl(_FLAG_FIELDS)}>>"},
    key=("symbol",),
)


def read_live_flags(store: Store) -> DataFrame:
    """Return the current anomaly flags, one row per flag."""
    return (
        MergeOnReadTable(store, LIVE_FLAGS).read().selectExpr("symbol", "inline(flags)")
    )


def apply_statements(store: Store, raw: DataFrame) -> None:
    """Upsert a micro-batch, keeping the highest id per key, and recompute its companies' flags.

    The flags are refreshed even if no fact changed, because the batch may be a replay of one that
    was interrupted between the two writes.
    """
    clean_df = checkpoint(clean(raw, PROFIT_LOSS))
    load_years(store, {PROFIT_LOSS: clean_df})
    fact_count = get_statement_table(store, PROFIT_LOSS).add(
        build_statement_facts(store, clean_df, PROFIT_LOSS)
    )

    symbols_df = clean_df.select("symbol").dropna().distinct()
    history_df = (
        StoredMarket(store).dated(PROFIT_LOSS).join(symbols_df, "symbol", "left_semi")
    )
    flags_df = union_all(
        [flag_z_score_outliers(history_df, Z_SCORE_METRICS[PROFIT_LOSS]), symbols_df]
    )
    flags_expr = f"collect_list(struct({', '.join(_FLAG_FIELDS)})) FILTER (WHERE metric IS NOT NULL)"
    symbol_count = MergeOnReadTable(store, LIVE_FLAGS).add(
        aggregate_by_symbol(flags_df, flags=flags_expr)
    )
    store.report("statement_stream", facts=fact_count, symbols=symbol_count)


def start_statement_stream(
    store: Store, statements_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Stream the profit and loss export. The company dimension must already be loaded."""
    return start_foreach_batch_stream(
        store, "statements", statements_df, apply_statements, trigger_interval
    )
