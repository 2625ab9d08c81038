"""Profile statements before a load shuffles their rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerloom.functions.periods import PERIOD_COLUMNS
from ledgerloom.functions.sql import literal, to_aliased_columns, select_columns
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.merge import KeyStats
from ledgerloom.schemas import Export
from ledgerloom.session import checkpoint


class StatementProfile:
    """Distinct periods and symbol key statistics of cleaned statements, computed in one pass."""

    def __init__(self, statement_dfs: Mapping[Export, DataFrame]):
        combined_df = union_all(
            select_columns(
                df,
                "symbol",
                "source_id",
                *PERIOD_COLUMNS,
                export=literal(statement.name),
            )
            for statement, df in statement_dfs.items()
        )
        period_keys = ["export", *PERIOD_COLUMNS]
        grouped = combined_df.groupingSets(
            [period_keys, ["export", "symbol"]], *period_keys, "symbol"
        )
        counts_df = grouped.agg(
            *to_aliased_columns(source_id="min(source_id)", n="count(*)")
        )
        # Per-symbol groups have null period columns, so they roll up into one row per statement.
        summary_aggs = to_aliased_columns(
            source_id="min(source_id)",
            total="sum(n) FILTER (WHERE symbol IS NOT NULL)",
            largest="max(n) FILTER (WHERE symbol IS NOT NULL)",
        )
        self._rows = checkpoint(counts_df.groupBy(*period_keys).agg(*summary_aggs))
        stats_rows = self._rows.filter("total IS NOT NULL").collect()
        self._sizes = {
            row.export: KeyStats(row.total, row.largest) for row in stats_rows
        }

    def periods(self, statement: Export) -> DataFrame:
        """Return the statement's distinct period values, each with its lowest `source_id`."""
        statement_df = self._rows.filter(f"export = {literal(statement.name)}")
        return statement_df.select(*PERIOD_COLUMNS, "source_id")

    def sizes(self, statement: Export) -> KeyStats:
        """Return the count of rows with a non-null symbol and the maximum count for one symbol."""
        return self._sizes.get(statement.name, KeyStats(0, 0))
