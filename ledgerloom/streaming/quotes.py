"""Stream the quote feed into the price table and daily feed statistics."""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.sql import with_columns, to_aliased_columns
from ledgerloom.schemas import columns_of_type
from ledgerloom.sources.store import Store, Table, TableSpec
from ledgerloom.streaming.arrivals import start_foreach_batch_stream
from ledgerloom.warehouse.backlog import MergeOnReadTable
from ledgerloom.warehouse.prices import get_latest_closes, get_price_table

LATE_THRESHOLD_HOURS = 24
GRACE_PERIOD_DAYS = 7

QUOTE_LOG = TableSpec(
    "feed",
    "quote_ledger",
    {"quote_id": "bigint", "ticker": "string", "fetch_day": "date"}
    | {"late": "boolean", "close": "double"},
    slice_by="fetch_day",
)
ACCEPTED_QUOTES = replace(QUOTE_LOG, name="admitted_quotes")
REJECTED_LATE_QUOTES = replace(QUOTE_LOG, layer="rejected", name="quote_stragglers")
_DAILY_STATS_COLUMNS = (
    {"ticker": "string", "fetch_day": "date"}
    | columns_of_type("bigint", "quotes", "late_quotes", "empty_quotes")
    | columns_of_type("double", "min_close", "max_close", "mean_close")
)
_DAILY_STATS_KEY = ("ticker", "fetch_day")
DAILY_QUOTE_STATS = TableSpec(
    "feed",
    "daily_quote_stats",
    _DAILY_STATS_COLUMNS,
    _DAILY_STATS_KEY,
    slice_by="trunc(fetch_day, 'week')",
)
CLOSED_QUOTE_DAYS = TableSpec(
    "feed", "closed_quote_days", _DAILY_STATS_COLUMNS, _DAILY_STATS_KEY, "fetch_day"
)

_DAILY_AGGREGATIONS = {
    "quotes": "count_if(NOT late)",
    "late_quotes": "count_if(late)",
    "empty_quotes": "count_if(NOT late AND close IS NULL)",
    "min_close": "min(close)",
    "max_close": "max(close)",
    "mean_close": "avg(close)",
}


def _utc_date(timestamp: str) -> str:
    """Return a SQL expression for the UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def _classify_quotes(quotes: DataFrame) -> DataFrame:
    """Convert quotes to the quote log schema; `close` is null unless it is on time and finite."""
    delay_micros = "unix_micros(received_at) - unix_micros(fetched_at)"
    is_late = f"{delay_micros} > {LATE_THRESHOLD_HOURS * 3600 * 1_000_000}"
    close_expr = (
        f"if({is_late} OR NOT abs(close_price) < double('inf'), NULL, close_price)"
    )
    classified_df = with_columns(
        quotes, fetch_day=_utc_date("fetched_at"), late=is_late, close=close_expr
    )
    return classified_df.select(*QUOTE_LOG.columns)


def _filter_new_quotes(
    table: Table, quotes_df: DataFrame, days: list[str]
) -> DataFrame:
    """Return quotes not yet in `table`. Duplicates share a fetch day, so only `days` are read."""
    return quotes_df.join(table.read(days), "quote_id", "left_anti")


def _aggregate_daily_stats(quotes_df: DataFrame) -> DataFrame:
    return quotes_df.groupBy(*_DAILY_STATS_KEY).agg(
        *to_aliased_columns(**_DAILY_AGGREGATIONS)
    )


def apply_prices(store: Store, quotes: DataFrame) -> None:
    """Upsert a micro-batch's closing prices, ignoring any fetched before the stored close."""
    store.report(
        "price_stream", closes=get_price_table(store).add(get_latest_closes(quotes))
    )


def apply_quote_stats(store: Store, quotes: DataFrame) -> None:
    """Append new quotes to the quote log and recompute statistics for the affected tickers and days.

    Unlike watermark-based deduplication, this counts a quote exactly once however late it arrives.
    """
    quote_log = store.table(QUOTE_LOG)
    batch_df = _classify_quotes(quotes)
    days = quote_log.slices_of(batch_df)
    quote_log.append(_filter_new_quotes(quote_log, batch_df.distinct(), days))
    affected_keys_df = batch_df.select(*_DAILY_STATS_KEY).distinct()
    stats_df = _aggregate_daily_stats(quote_log.read(days)).join(
        affected_keys_df, list(_DAILY_STATS_KEY)
    )
    MergeOnReadTable(store, DAILY_QUOTE_STATS).add(stats_df)


def apply_closed_days(
    store: Store, quotes: DataFrame, grace_days: int = GRACE_PERIOD_DAYS
) -> None:
    """Accept quotes for open days, reject those for closed days, and close days past the grace period."""
    accepted_table = store.table(ACCEPTED_QUOTES)
    rejected_table = store.table(REJECTED_LATE_QUOTES)
    closed_days_table = store.table(CLOSED_QUOTE_DAYS)
    batch_df = _classify_quotes(quotes)
    last_closed_day = max(closed_days_table.slices(), default="")
    days = accepted_table.slices_of(batch_df)
    new_quotes_df = _filter_new_quotes(accepted_table, batch_df.distinct(), days)
    is_day_closed = new_quotes_df.fetch_day.cast("string") <= last_closed_day
    if any(day <= last_closed_day for day in days):
        rejected_table.append(
            _filter_new_quotes(
                rejected_table, new_quotes_df.filter(is_day_closed), days
            )
        )
    accepted_table.append(new_quotes_df.filter(~is_day_closed))

    pending_days = [
        date.fromisoformat(day)
        for day in accepted_table.slices()
        if day > last_closed_day
    ]
    days_to_close = [
        str(day)
        for day in pending_days
        if day + timedelta(grace_days) < pending_days[-1]
    ]
    if days_to_close:
        closed_days_table.append(
            _aggregate_daily_stats(accepted_table.read(days_to_close))
        )
    open_days = list(map(str, pending_days[len(days_to_close) :]))
    store.report(
        CLOSED_QUOTE_DAYS.name,
        stragglers=rejected_table.count(),
        open_days=open_days,
        open_quotes=accepted_table.read(open_days).count(),
    )


def start_price_stream(
    store: Store, quotes: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Stream the quote feed into the price table."""
    return start_foreach_batch_stream(
        store, "prices", quotes, apply_prices, trigger_interval
    )


def start_quote_stats_stream(
    store: Store, quotes: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Stream the quote feed into daily statistics, updating a day whenever new quotes arrive for it."""
    return start_foreach_batch_stream(
        store, "daily_quote_stats", quotes, apply_quote_stats, trigger_interval
    )


def start_closed_days_stream(
    store: Store,
    quotes: DataFrame,
    trigger_interval: str | None = None,
    grace_days: int = GRACE_PERIOD_DAYS,
) -> StreamingQuery:
    """Write each day's final statistics once, when the feed is `grace_days` past the end of that day.

    Intended for consumers that need append-only output. Quotes for a closed day are quarantined in
    `rejected/quote_stragglers`; the report counts them and shows the days and quotes still pending.
    """
    batch_fn = partial(apply_closed_days, grace_days=grace_days)
    return start_foreach_batch_stream(
        store, "closed_quote_days", quotes, batch_fn, trigger_interval
    )
