"""A caching `Market` wrapper for jobs in which several models read the same statement histories."""

import threading
from collections.abc import Iterable, Mapping, Sequence
from functools import cache, partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from ledgerloom.functions.periods import TIME_ORDER
from ledgerloom.operators.merge import (
    MAX_DUPLICATES_IN_TASK,
    KeyStats,
    repartition_unless_skewed,
    compute_key_stats,
)
from ledgerloom.schemas import Export
from ledgerloom.session import repartition_by_key, run_concurrently
from ledgerloom.warehouse.facts import get_latest_statement_rows
from ledgerloom.warehouse.market import Market


class CachedMarket(Market):
    """Wrap a `Market` so that its `dated` rows are deduplicated, shuffled and sorted only once.

    The rows include the given metric columns and stay cached from first use until `close`.
    Unlike files, the cache lets Spark know that they are partitioned by symbol.
    """

    ordered = True

    def __init__(
        self,
        market: Market,
        metric_columns: Mapping[Export, Sequence[str]],
        level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
    ):
        self.spark = market.spark
        self._market = market
        self._figures = metric_columns
        self._level = level
        self._sizes = cache(
            lambda statement: compute_key_stats(market.entries(statement), "symbol")
        )
        self._held: dict[Export, DataFrame] = {}
        self._lock = threading.Lock()

    @property
    def companies(self) -> DataFrame:
        return self._market.companies

    @property
    def directory(self) -> DataFrame:
        return self._market.directory

    @property
    def analysis(self) -> DataFrame:
        return self._market.analysis

    @property
    def remarks(self) -> DataFrame:
        return self._market.remarks

    def current(self, statement: Export) -> DataFrame:
        return self._market.current(statement)

    def entries(self, statement: Export) -> DataFrame:
        return self._market.entries(statement)

    def dated(self, statement: Export) -> DataFrame:
        with self._lock:
            uncached = [s for s in self._figures if s not in self._held]
            run_concurrently(self.spark, (partial(self._hold, s) for s in uncached))
        return self._held[statement]

    def size(self, statements: Iterable[Export]) -> int:
        return sum(self._sizes(statement).total or 0 for statement in statements)

    def close(self) -> None:
        """Unpersist the cached DataFrames."""
        while self._held:
            self._held.popitem()[1].unpersist()

    def _hold(self, statement: Export) -> None:
        key_stats = KeyStats(
            MAX_DUPLICATES_IN_TASK * self.size([statement]),
            self._sizes(statement).largest,
        )
        df = get_latest_statement_rows(
            repartition_unless_skewed(self.entries(statement), "symbol", key_stats),
            statement,
        )
        columns = dict.fromkeys(
            ["symbol", "source_id", *TIME_ORDER, *self._figures[statement]]
        )
        df = df.filter("fiscal_year IS NOT NULL").select(*columns)
        # Spark optimises this shuffle away unless a skewed symbol prevented the repartition above.
        df = repartition_by_key(df, "symbol", key_stats.total)
        self._held[statement] = df.sortWithinPartitions("symbol", *TIME_ORDER).persist(
            self._level
        )
        # The cache only reports its partitioning once it is materialised.
        self._held[statement].count()
