"""Tests that stream output is unaffected by row order, duplicates, batching and replays."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from ledgerloom.schemas import PRICE_QUOTES
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.store import Table
from ledgerloom.streaming import queries, quotes, statements
from ledgerloom.warehouse.model import FACT_STOCK_PRICE
from ledgerloom.warehouse.prices import get_price_table
from ledgerloom.warehouse.queries import load_stock_prices
from tests.deliveries import companies, entry, history, append_table_file, quote

# Maps each stream to its source table and the last table written in a micro-batch.
STREAMS = {
    "stream_price_upsert": ("price_quotes", FACT_STOCK_PRICE),
    "stream_daily_quote_stats": ("price_quotes", quotes.DAILY_QUOTE_STATS),
    "stream_anomaly_refresh": ("profitandloss", statements.LIVE_FLAGS),
}


def count_rows_on_disk(store) -> int:
    return sum(
        pq.read_metadata(f).num_rows
        for f in Path(store.root.path).rglob("part-*.parquet")
    )


def test_superseded_table_versions_are_cleaned_up(spark, tmp_path, store):
    for quote_id in range(5):
        append_table_file(tmp_path, "price_quotes", [quote(quote_id, 10.0 + quote_id)])
    prices_df = queries.stream_price_upsert(
        spark, str(tmp_path), store.root.path, batch_files=1
    )
    assert [row.close_price for row in prices_df.collect()] == [14]
    assert len(store.table(FACT_STOCK_PRICE).unused_folders()) <= 1


def test_batch_load_preserves_newer_quote_in_backlog(spark, deliver, store):
    input_dir = deliver(price_quotes=[quote(day, 1.0, day=day) for day in range(20)])
    queries.stream_price_upsert(spark, input_dir, store.root.path)
    append_table_file(input_dir, "price_quotes", [quote(50, 2.0, hours=9)])
    queries.stream_price_upsert(spark, input_dir, store.root.path)
    older_quotes_dir = deliver(
        price_quotes=[quote(60, 3.0, hours=5), quote(61, 4.0, hours=5, day=2)]
    )
    prices_df = load_stock_prices(spark, older_quotes_dir, store.root.path).filter(
        "close_price > 1"
    )
    assert sorted(row.close_price for row in prices_df.collect()) == [2, 4]


def test_out_of_order_quote_does_not_overwrite_newer_quote(spark, tmp_path, store):
    for record in (quote(1, 10.0, hours=5), quote(2, 20.0, hours=1)):
        append_table_file(tmp_path, "price_quotes", [record])
    stream_df = Delivery(spark, str(tmp_path)).stream(PRICE_QUOTES, files_per_batch=1)
    quotes.start_price_stream(store, stream_df).awaitTermination()
    assert get_price_table(store).read().select(
        "quote_id", "close_price"
    ).collect() == [(1, 10)]
    assert (
        len(list(Path(store.root.path, "reports", "price_stream").glob("*.json"))) == 2
    )


def test_restatement_clears_flag_and_replay_does_not_restore_it(spark, deliver, store):
    original_rows = history("A", sales=[10] * 11 + [80])
    input_dir = deliver(companies=companies("A"), profitandloss=original_rows)
    assert (
        queries.stream_anomaly_refresh(spark, input_dir, store.root.path).count() == 1
    )
    for batch in ([entry(99, "A", "Mar-24", sales=10)], original_rows):
        append_table_file(input_dir, "profitandloss", batch)
        assert (
            queries.stream_anomaly_refresh(spark, input_dir, store.root.path).count()
            == 0
        )


def test_closed_day_is_final_and_late_quotes_are_counted(spark, deliver, store):
    def run_and_collect_closed_days() -> list[tuple]:
        days_df = queries.stream_closed_quote_days(spark, input_dir, store.root.path)
        return days_df.select("fetch_day", "quotes", "mean_close").collect()

    input_dir = deliver(price_quotes=[quote(1, 10.0)])
    assert run_and_collect_closed_days() == []
    append_table_file(
        input_dir,
        "price_quotes",
        [quote(1, 10.0), quote(2, 20.0), quote(3, 5.0, hours=24 * 9)],
    )
    assert run_and_collect_closed_days() == [(date(2025, 2, 1), 2, 15.0)]
    append_table_file(input_dir, "price_quotes", [quote(4, 99.0), quote(2, 20.0)])
    assert run_and_collect_closed_days() == [(date(2025, 2, 1), 2, 15.0)]
    assert store.read(quotes.REJECTED_LATE_QUOTES).select(
        "quote_id", "close"
    ).collect() == [(4, 99.0)]
    open_day_metrics = {"open_days": ["2025-02-10"], "open_quotes": 1}
    assert (
        store.last_report("closed_quote_days") == {"stragglers": 1} | open_day_metrics
    )
