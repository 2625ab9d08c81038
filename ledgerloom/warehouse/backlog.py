"""Merge-on-read upserts, whose cost scales with the batch size rather than the table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import with_columns
from ledgerloom.operators.merge import latest_per_key, merged, filter_new_or_updated
from ledgerloom.sources.store import Store, Table, TableSpec

COMPACTION_RATIO = 0.2


class MergeOnReadTable:
    """A keyed base table plus a backlog table to which incoming batches are appended.

    Reads merge the two. The backlog is compacted into the base table once it exceeds
    `COMPACTION_RATIO` of its row count, which keeps amortized write amplification low at any table
    size. The latest batch takes precedence, unless `newest` names version columns, in which case
    the row with the highest version does.
    """

    def __init__(self, store: Store, spec: TableSpec, newest: Sequence[str] = ()):
        backlog_columns = spec.columns | {"arrival": "bigint"}
        self.spec, self._newest = spec, newest
        self._table = store.table(spec)
        self._backlog = store.table(TableSpec("backlog", spec.name, backlog_columns))

    def read(self) -> DataFrame:
        """Return the base table merged with the backlog, one row per key."""
        base_df = self._table.read()
        if not self._backlog.count():
            return base_df
        updates_df = self._waiting()
        if self._newest:
            updates_df = filter_new_or_updated(
                base_df, updates_df, self.spec.key, self._newest
            )
        return merged(base_df, updates_df, self.spec.key).select(base_df.columns)

    def add(self, batch_df: DataFrame) -> int:
        """Upsert a batch that has one row per key, and return its row count."""
        if not self._table.count():
            return self._table.replace(batch_df)
        count = self._backlog.append(
            with_columns(batch_df, arrival=str(self._backlog.version()))
        )
        if self._backlog.count() > COMPACTION_RATIO * self._table.count():
            self.folded()
        return count

    def folded(self) -> Table:
        """Compact the backlog into the base table and return that table. This is idempotent."""
        if self._backlog.count():
            self._table.upsert(self._waiting(), self._newest)
            self._backlog.replace(self._backlog.read([]))
        return self._table

    def _waiting(self) -> DataFrame:
        order_by = self._newest or ["arrival"]
        return latest_per_key(self._backlog.read(), self.spec.key, order_by).drop(
            "arrival"
        )
