"""Read and write the clean layer as CSV folders, for exchanging data with other teams."""

from functools import partial

from pyspark.sql import DataFrame

from ledgerloom.functions.cells import parse_boolean
from ledgerloom.functions.sql import select_columns
from ledgerloom.schemas import EXPORTS, Export, columns_of_type
from ledgerloom.session import run_concurrently
from ledgerloom.sources.store import SnapshotFolder, Store, TableSpec
from ledgerloom.warehouse.cleaning import CLEAN_TABLES, TableProvider

# Spark also reads a quoted empty string as null, unless `nullValue` is set to a value that never occurs.
_NULL_SENTINEL = "\0null\0"


def _get_csv_folder(store: Store, export: Export) -> SnapshotFolder:
    columns = columns_of_type("string", *CLEAN_TABLES[export].columns)
    return store.plain_folder(
        TableSpec("clean_csv", export.name, columns, file_format="csv")
    )


def write_clean_csv(store: Store, clean_layer: TableProvider) -> None:
    """Overwrite the seven folders under `clean_csv`. Booleans are written as `True` and `False`."""

    def write_export(export: Export) -> int:
        column_exprs = {
            name: f"initcap(string({name}))" if dtype == "boolean" else name
            for name, dtype in CLEAN_TABLES[export].columns.items()
        }
        return _get_csv_folder(store, export).replace(
            select_columns(clean_layer(export), **column_exprs)
        )

    counts = run_concurrently(
        store.spark, (partial(write_export, export) for export in EXPORTS)
    )
    store.report(
        "clean_csv", rows={export.name: count for export, count in zip(EXPORTS, counts)}
    )


def read_clean_csv(store: Store) -> TableProvider:
    """Read the typed clean layer from `clean_csv`. Unparseable values become null, or false for booleans."""

    def read_table(export: Export) -> DataFrame:
        cast_exprs = {
            name: (
                parse_boolean(name)
                if dtype == "boolean"
                else f"try_cast({name} AS {dtype})"
            )
            for name, dtype in CLEAN_TABLES[export].columns.items()
        }
        return select_columns(
            _get_csv_folder(store, export).read(nullValue=_NULL_SENTINEL), **cast_exprs
        )

    return read_table
