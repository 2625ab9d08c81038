"""Start streaming queries that apply each micro-batch to the store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources.store import Store


def start_foreach_batch_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    batch_fn: Callable[[Store, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `batch_fn` on each micro-batch, resuming from `streams/<name>` if present.

    The query stops after processing all available data, unless a `trigger_interval` such as
    `5 minutes` is given. Table versions that this run writes and then supersedes are deleted at the
    start of the next micro-batch.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        store.remove_own_superseded()
        batch_fn(store.in_session(batch_df.sparkSession), batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", (store.root / "streams" / name).path)
        .trigger(**trigger)
        .start()
    )
