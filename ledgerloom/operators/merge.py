"""Skew-aware deduplication by key, and upserts of source rows into a target table."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import to_aliased_columns, select_columns
from ledgerloom.session import repartition_by_key, task_count

# A key with more rows than this is skewed: it would noticeably slow the task that processes it.
MAX_ROWS_PER_KEY = 10_000
# A task that aggregates and sorts holds each row in two hash tables and a sort buffer.
MAX_DUPLICATES_IN_TASK = 3


class KeyStats(NamedTuple):
    """Row counts for a whole table and for its most frequent key."""

    total: int | None
    largest: int | None


def compute_key_stats(rows: DataFrame, key: str) -> KeyStats:
    """Compute row counts by scanning only the key column. Null keys count only towards `total`."""
    aggregates = to_aliased_columns(
        total="sum(count)", largest=f"max(count) FILTER (WHERE {key} IS NOT NULL)"
    )
    return KeyStats(*rows.groupBy(key).count().agg(*aggregates).first())


def repartition_unless_skewed(
    rows: DataFrame, key: str, sizes: KeyStats | None = None
) -> DataFrame:
    """Drop null keys and repartition by `key`, so later operations on it share one shuffle.

    If any key is skewed, skip the repartition so that `latest_per_key` can aggregate map-side
    before the shuffle. Detecting skew costs an extra scan of the key column unless `sizes` is given.
    """
    total_rows, max_key_rows = sizes or compute_key_stats(rows, key)
    rows = rows.filter(f"{key} IS NOT NULL")
    return (
        repartition_by_key(rows, key, total_rows)
        if max_key_rows and max_key_rows <= MAX_ROWS_PER_KEY
        else rows
    )


def find_skewed_keys(rows: DataFrame, key: str) -> list:
    """Return the most skewed keys, at most one per task; any other fits a task's share of rows."""
    counts_df = rows.filter(f"{key} IS NOT NULL").groupBy(key).count()
    skewed_df = counts_df.filter(f"count > {MAX_ROWS_PER_KEY}").orderBy(
        F.desc("count"), key
    )
    return [value for value, _ in skewed_df.take(task_count(rows.sparkSession))]


def reduce_by_key(
    rows: DataFrame, key: str, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Drop null keys, repartition by `key` and apply `reduce_fn`.

    Skewed keys are also reduced before the repartition, so `reduce_fn` must be idempotent.
    """
    total_rows, max_key_rows = compute_key_stats(rows, key)
    rows = rows.filter(f"{key} IS NOT NULL")
    if max_key_rows and max_key_rows > MAX_ROWS_PER_KEY:
        is_skewed = F.col(key).isin(find_skewed_keys(rows, key))
        rows = rows.filter(~is_skewed).unionByName(reduce_fn(rows.filter(is_skewed)))
    return reduce_fn(
        repartition_by_key(rows, key, MAX_DUPLICATES_IN_TASK * (total_rows or 0))
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the entire row with the highest `order`.

    Uses an aggregate rather than a window, so duplicates are combined map-side before the shuffle
    and even a key with a third of all rows costs no more than any other.
    """
    value_columns = [column for column in rows.columns if column not in (*key, *order)]
    grouped = rows.groupBy(*key)
    if len(order) == 1:
        # One aggregate per column lets Spark prune unused columns and use hash aggregation.
        aggregates = {
            column: f"max_by(`{column}`, {order[0]})" for column in value_columns
        }
        latest_df = grouped.agg(
            F.max(order[0]).alias(order[0]), *to_aliased_columns(**aggregates)
        )
    else:
        latest_df = grouped.agg(
            F.max(F.struct(*order, *value_columns)).alias("_row")
        ).select(*key, "_row.*")
    return latest_df.selectExpr(*rows.columns)


def merged(target_df: DataFrame, source_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert source rows into the target, replacing matched rows entirely, nulls included."""
    return target_df.join(source_df.select(*key), list(key), "left_anti").unionByName(
        source_df
    )


def filter_new_or_updated(
    target_df: DataFrame, source_df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return source rows with a new key or a higher `order` than the matching target row."""
    version = f"struct({', '.join(order)})"
    joined_df = source_df.join(
        select_columns(target_df, *key, _stored=version), list(key), "left"
    )
    return joined_df.filter(f"_stored IS NULL OR {version} > _stored").drop("_stored")


def with_merge_action(
    after_df: DataFrame, before_df: DataFrame, source_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add an `action` column marking each row after an upsert as `inserted`, `updated` or `kept`.

    The two large tables are joined only with source-sized tables, never with each other.
    """
    key = list(key)
    source_keys_df = source_df.select(key)
    key_occurrences_df = source_keys_df.union(
        before_df.select(key).join(source_keys_df, key, "left_semi")
    )
    action = to_aliased_columns(action="if(count(*) > 1, 'updated', 'inserted')")
    changes_df = key_occurrences_df.groupBy(key).agg(*action)
    return after_df.join(changes_df, key, "left").fillna("kept", ["action"])
