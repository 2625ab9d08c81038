"""Load a model's CSV export into the warehouse, overwriting the target table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.session import run_concurrently
from ledgerloom.sources.store import Store, TableSpec


def load_export(
    store: Store,
    export: TableSpec,
    target: TableSpec,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite `target` with the export rows that `transform` keeps, and report row counts.

    If the export is missing or no rows are kept, the table is left unchanged: a failed model run
    must not empty the warehouse.
    """
    source_df = store.plain_folder(export).read()
    target_table = store.table(target)
    previous_count = target_table.count()
    source_count, loaded_count = run_concurrently(
        store.spark,
        [
            source_df.count,
            lambda: target_table.replace(transform(source_df), unless_empty=True),
        ],
    )
    store.report(
        target.name,
        rows_offered=source_count,
        rows_dropped=source_count - loaded_count,
        rows_before=previous_count,
        rows_after=loaded_count or previous_count,
    )
