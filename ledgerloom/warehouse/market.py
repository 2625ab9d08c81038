"""A common data access interface for analytics, before or after the warehouse load."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.periods import TIME_ORDER
from ledgerloom.operators.merge import reduce_by_key
from ledgerloom.schemas import ANALYSIS, COMPANIES, REMARKS, SECTOR_MAP, Export
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.store import Store, Table, TableSpec
from ledgerloom.warehouse import facts
from ledgerloom.warehouse.cleaning import (
    CLEAN_SECTOR_MAPPING,
    CLEAN_TABLES,
    TableProvider,
    clean,
    build_company_lookup,
)
from ledgerloom.warehouse.dimensions import get_latest_companies
from ledgerloom.warehouse.model import (
    DIM_COMPANY,
    FACT_ANALYSIS,
    FACT_COLUMN_RENAMES,
    FACT_PROS_CONS,
    FACT_SCORES,
    STATEMENT_FACTS,
)


class Market(ABC):
    """Companies, statements and growth metrics, with duplicate and superseded rows removed.

    Every DataFrame is lazy, so a job reads only the tables and columns that it uses.
    """

    spark: SparkSession
    # Whether `dated` returns rows partitioned by symbol and sorted chronologically.
    ordered = False

    @property
    @abstractmethod
    def companies(self) -> DataFrame:
        """One row per listed company."""

    @property
    @abstractmethod
    def directory(self) -> DataFrame:
        """The listed companies with their `sector`."""

    @property
    @abstractmethod
    def analysis(self) -> DataFrame:
        """Growth metrics and return on equity, one row per symbol and period (e.g. `3Y`)."""

    @property
    @abstractmethod
    def remarks(self) -> DataFrame:
        """Pros and cons entered manually by analysts."""

    @abstractmethod
    def current(self, statement: Export) -> DataFrame:
        """Return the latest statement row per symbol and period, with its ratios."""

    @abstractmethod
    def entries(self, statement: Export) -> DataFrame:
        """Return a statement's rows, which may include duplicate and superseded ones.

        They cover the same symbols and periods as `current` but avoid the deduplication shuffle.
        """

    def dated(self, statement: Export) -> DataFrame:
        """Return the current rows that have a fiscal year, excluding TTM and unparseable periods."""
        return self.current(statement).filter("fiscal_year IS NOT NULL")

    def listed(self, df: DataFrame) -> DataFrame:
        """Filter rows to listed companies."""
        return df.join(self.companies.select("symbol"), "symbol", "left_semi")

    def size(self, statements: Iterable[Export]) -> int:
        """Return an upper bound on the current row count by counting `entries` without parsing."""
        return sum(self.entries(statement).count() for statement in statements)

    def last_stored_year(self, statement: Export) -> int | None:
        """Return the latest fiscal year in a statement's table, if known without a scan."""
        return None

    @property
    def sectors(self) -> DataFrame:
        return self.directory.select("symbol", "sector")

    @property
    def score_history(self) -> DataFrame | None:
        """All stored scoring runs, or None if there are none."""
        return None

    @property
    def newest_scores(self) -> DataFrame | None:
        """The latest stored scoring run, read from its partition only, or None if there is none."""
        return None


class CleanMarket(Market):
    """A `Market` backed by cleaned rows before any load, so it includes unlisted symbols."""

    def __init__(
        self,
        spark: SparkSession,
        clean_layer: TableProvider,
        sector_map: Callable[[], DataFrame],
    ):
        self.spark = spark
        self._clean = cache(clean_layer)
        self._sector_map = sector_map

    @cached_property
    def companies(self) -> DataFrame:
        return get_latest_companies(self._clean(COMPANIES))

    @cached_property
    def directory(self) -> DataFrame:
        return build_company_lookup(self._clean(COMPANIES), self._sector_map())

    @cached_property
    def analysis(self) -> DataFrame:
        return facts.get_latest_vendor_metrics(self._clean(ANALYSIS))

    @property
    def remarks(self) -> DataFrame:
        return self._clean(REMARKS)

    def current(self, statement: Export) -> DataFrame:
        return facts.get_latest_statement_rows(self._clean(statement), statement)

    def entries(self, statement: Export) -> DataFrame:
        return self._clean(statement)

    def histories(self, statement: Export) -> DataFrame:
        """Return `dated` rows partitioned by symbol and sorted chronologically, in one shuffle."""

        def get_dated_rows(entries_df: DataFrame) -> DataFrame:
            return CleanMarket(
                self.spark, lambda _: entries_df, self._sector_map
            ).dated(statement)

        dated_df = reduce_by_key(self.entries(statement), "symbol", get_dated_rows)
        return dated_df.sortWithinPartitions("symbol", *TIME_ORDER)


class StoredMarket(Market):
    """A `Market` backed by the warehouse tables, which contain listed companies only."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self.store = store

    @property
    def companies(self) -> DataFrame:
        return self.store.read(DIM_COMPANY)

    @property
    def directory(self) -> DataFrame:
        return self.companies

    @property
    def analysis(self) -> DataFrame:
        return self.store.read(FACT_ANALYSIS)

    @property
    def remarks(self) -> DataFrame:
        return self.store.table(FACT_PROS_CONS).read([facts.MANUAL_SOURCE])

    @property
    def score_history(self) -> DataFrame | None:
        scores_table = self.store.table(FACT_SCORES)
        return scores_table.read() if scores_table.count() else None

    @property
    def newest_scores(self) -> DataFrame | None:
        scores_table = self.store.table(FACT_SCORES)
        return (
            scores_table.read(scores_table.slices()[-1:])
            if scores_table.count()
            else None
        )

    def current(self, statement: Export) -> DataFrame:
        export_names = {
            fact_name: name for name, fact_name in FACT_COLUMN_RENAMES.items()
        }
        return facts.read_statement_facts(self.store, statement).withColumnsRenamed(
            export_names
        )

    def entries(self, statement: Export) -> DataFrame:
        return self.current(statement)

    def last_stored_year(self, statement: Export) -> int | None:
        year_partitions = self.store.table(STATEMENT_FACTS[statement]).slices()
        return max(
            (int(year) for year in year_partitions if year.isdigit()), default=None
        )


def open_market(spark: SparkSession, path: str) -> Market:
    """Open a `Market` over a store's warehouse, a store's `clean` directory or a raw delivery."""
    store = Store(spark, path)
    if store.table(DIM_COMPANY).exists():
        return StoredMarket(store)

    def get_clean_table(spec: TableSpec) -> Table:
        return Table(store.root / spec.name, spec)

    sector_mapping = get_clean_table(CLEAN_SECTOR_MAPPING)
    if sector_mapping.exists():
        return CleanMarket(
            spark,
            lambda export: get_clean_table(CLEAN_TABLES[export]).read().drop("sector"),
            sector_mapping.read,
        )
    delivery = Delivery(spark, path)
    return CleanMarket(
        spark,
        lambda export: clean(delivery.read(export), export),
        lambda: delivery.read(SECTOR_MAP, optional=True),
    )
