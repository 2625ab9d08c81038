"""Incremental load of a subsequent delivery of all exports into an existing warehouse."""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_aliased_columns, select_columns
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.series import aggregate_by_symbol
from ledgerloom.schemas import (
    ANNUAL_REPORTS,
    EXPORTS,
    REMARKS,
    STATEMENTS,
    Export,
    columns_of_type,
)
from ledgerloom.sources.store import Store, TableSpec
from ledgerloom.warehouse.cleaning import TableProvider
from ledgerloom.warehouse.facts import read_statement_facts
from ledgerloom.warehouse.load import load_warehouse

PERIOD_CHANGES = TableSpec(
    "staging",
    "period_changes",
    {"symbol": "string"} | columns_of_type("bigint", "inserted", "updated", "kept"),
)


def record_period_changes(store: Store, table_provider: TableProvider) -> None:
    """Record each symbol's counts of inserted, updated and kept periods. Call before the load."""

    def flag_period_sources(statement: Export) -> DataFrame:
        sources = {
            "true": table_provider(statement),
            "false": read_statement_facts(store, statement),
        }
        keys_df = union_all(
            select_columns(sources[is_new], "symbol", "year_label", new=is_new)
            for is_new in sources
        )
        source_flags = to_aliased_columns(
            delivered="bool_or(new)", stored="NOT bool_and(new)"
        )
        return keys_df.dropna().groupBy("symbol", "year_label").agg(*source_flags)

    changes_df = aggregate_by_symbol(
        union_all(map(flag_period_sources, STATEMENTS)),
        inserted="count_if(NOT stored)",
        updated="count_if(delivered AND stored)",
        kept="count_if(NOT delivered)",
    )
    store.table(PERIOD_CHANGES).replace(changes_df)


def load_redelivery(store: Store, table_provider: TableProvider) -> None:
    """Load a subsequent delivery, keeping stored remarks or report links if that export is empty."""
    empty_exports = [
        export
        for export in (REMARKS, ANNUAL_REPORTS)
        if table_provider(export).isEmpty()
    ]
    load_warehouse(
        store,
        table_provider,
        [export for export in EXPORTS if export not in empty_exports],
    )
