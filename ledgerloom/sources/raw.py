"""The raw layer: one CSV folder per export, with all values kept as unparsed strings."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import with_columns
from ledgerloom.operators.frames import create_empty_df, create_local_df
from ledgerloom.operators.joins import broadcast_or_salted_join
from ledgerloom.operators.ranking import with_row_number
from ledgerloom.schemas import COMPANIES, Export, to_ddl, columns_of_type
from ledgerloom.session import run_concurrently
from ledgerloom.sources.files import READ_OPTIONS, Location
from ledgerloom.sources.store import Store, TableSpec

# monotonically_increasing_id() stores the row number within a partition in the lower 33 bits.
_ROW_ID_STRIDE = 1 << 33


def raw_table_spec(export: Export, numbered: bool = False) -> TableSpec:
    """Return an export's raw table spec. If `numbered`, companies get a trailing `row_id`."""
    column_names = export.columns if numbered else export.source_columns
    return TableSpec(
        "raw", export.name, columns_of_type("string", *column_names), file_format="csv"
    )


def with_file_position(df: DataFrame) -> DataFrame:
    """Add `_file`, the zero-based file index in path order, and `_row`, increasing within a file.

    The input format must be non-splittable, so that each file is read by a single task.
    """
    paths = list(enumerate(sorted(df.inputFiles())))
    files_df = create_local_df(
        df.sparkSession, paths, {"_file": "bigint", "_path": "string"}
    )
    row_expr = f"monotonically_increasing_id() % {_ROW_ID_STRIDE}"
    indexed_df = with_columns(df, _path="input_file_name()", _row=row_expr)
    return broadcast_or_salted_join(
        indexed_df, files_df, len(paths), "_path", spread_by="_row", how="left"
    )


def read_raw_csv(source: Location, export: Export) -> DataFrame:
    """Read a CSV file or folder with an all-string schema, matching columns by position.

    Header names are ignored. A missing or invalid entry number is derived from the file order and
    the row's position in its file. Returns an empty DataFrame if the source does not exist.
    """
    spark = source.spark
    entry_column = export.entry_column
    if not source.exists():
        return create_empty_df(spark, export.columns)
    schema = to_ddl(raw_table_spec(export, numbered=True).columns)
    df = spark.read.load(source.path, "csv", schema, **READ_OPTIONS["csv"])
    entry_expr = (
        f"coalesce(try_cast({entry_column} AS bigint), _file * {_ROW_ID_STRIDE} + _row)"
    )
    return with_columns(with_file_position(df), **{entry_column: entry_expr}).select(
        df.columns
    )


def read_raw_layer(store: Store, export: Export) -> DataFrame:
    """Read an export from the store's raw layer. The result is empty if it was never extracted."""
    return read_raw_csv(store.plain_folder(raw_table_spec(export)).folder, export)


def sort_in_delivery_order(df: DataFrame, export: Export, *order_by: str) -> DataFrame:
    """Sort only the companies export, which has no source id and so relies on file order."""
    return df.orderBy(*order_by) if export is COMPANIES else df


def write_raw_layer(
    store: Store, tables: Mapping[Export, DataFrame], numbered: bool = False
) -> dict[str, int]:
    """Overwrite the raw folders of the given exports and return the row count per table."""
    write_jobs = (
        partial(store.plain_folder(raw_table_spec(export, numbered)).replace, df)
        for export, df in tables.items()
    )
    row_counts = run_concurrently(store.spark, write_jobs)
    return {export.name: count for export, count in zip(tables, row_counts)}


def with_entry_numbers(
    df: DataFrame, files_df: DataFrame, row_column: str
) -> DataFrame:
    """Add `entry`, a bigint sort key that orders records by file and then by `row_column`.

    `files_df` has a single column, the file id. Ids may be any bigint, so they are ranked first.
    """
    (file_column,) = files_df.columns
    file_ranks = with_row_number(files_df.distinct(), [file_column]).select(
        file_column, "position"
    )
    ranked_df = broadcast_or_salted_join(
        df, file_ranks, file_ranks.count(), file_column, spread_by=row_column
    )
    return with_columns(
        ranked_df, entry=f"shiftleft(position, 31) + {row_column}"
    ).drop("position")
