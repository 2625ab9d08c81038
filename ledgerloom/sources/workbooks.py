"""Extract exports from spreadsheets with title rows, repeated headers and variable-length rows."""

from pyspark.sql import DataFrame

from ledgerloom.functions.cells import null_if_missing, trim_whitespace
from ledgerloom.functions.sql import lookup, is_in, select_columns
from ledgerloom.schemas import COMPANIES, EXPORT_NAMES, EXPORTS, Export
from ledgerloom.session import run_concurrently
from ledgerloom.sources.raw import (
    sort_in_delivery_order,
    with_entry_numbers,
    write_raw_layer,
)
from ledgerloom.sources.store import Store, TableSpec

HEADER_ROW = 1


def sheet_records(sheet_rows_df: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Return the data rows of sheets named after an export, aligned by position to its source columns.

    Drops rows up to and including the header, repeated headers, blank rows and companies without a
    symbol. Null tokens become null and company names are trimmed; other text is left unchanged.
    """
    df = sheet_rows_df.filter(is_in("sheet", EXPORT_NAMES))
    headers_df = df.filter(df.row_no == header_row).select("workbook_id", "cells")
    # Including the cells in the join key avoids skew: even one huge workbook spreads across all tasks.
    data_df = df.filter(df.row_no > header_row).join(
        headers_df, headers_df.columns, "left_anti"
    )

    column_count = lookup(
        "sheet", {export.name: len(export.source_columns) for export in EXPORTS}
    )
    is_company = f"sheet = '{COMPANIES.name}'"
    cells_to_check = f"slice(cells, 1, if({is_company}, 1, {column_count}))"
    data_df = data_df.filter(
        f"exists({cells_to_check}, cell -> {null_if_missing('cell')} IS NOT NULL)"
    )

    cell = null_if_missing("get(cells, i)")
    is_company_name = (
        f"{is_company} AND i = {COMPANIES.source_columns.index('company_name')}"
    )
    aligned_cells = f"transform(sequence(0, {column_count} - 1), i -> if({is_company_name}, {trim_whitespace(cell)}, {cell}))"
    return select_columns(
        data_df, "workbook_id", "row_no", table_name="sheet", cells=aligned_cells
    )


def extract_workbooks(
    store: Store, sheet_rows_df: DataFrame, numbered: bool = False
) -> DataFrame:
    """Write the raw layer from spreadsheets and return the extracted records.

    Spreadsheet ids restart in every workbook. If `numbered` is set, they are replaced with sequence
    numbers in delivery order, so that a later workbook or row supersedes an earlier one.
    """
    records_df = sheet_records(sheet_rows_df)
    if numbered:
        records_df = with_entry_numbers(
            records_df, sheet_rows_df.select("workbook_id"), "row_no"
        )
    staging_table = store.table(
        TableSpec(
            "staging", "sheet_records", dict(records_df.dtypes), slice_by="table_name"
        )
    )
    known_sheets_df = (
        sheet_rows_df.filter(is_in("sheet", EXPORT_NAMES)).select("sheet").distinct()
    )
    _, sheets = run_concurrently(
        store.spark,
        [lambda: staging_table.replace(records_df), known_sheets_df.collect],
    )
    delivered_names = {row.sheet for row in sheets}

    def build_export_df(export: Export) -> DataFrame:
        cell_exprs = {
            name: f"cells[{index}]" for index, name in enumerate(export.source_columns)
        }
        entry_override = {export.entry_column: "entry"} if numbered else {}
        sorted_df = sort_in_delivery_order(
            staging_table.read([export.name]), export, "workbook_id", "row_no"
        )
        return select_columns(sorted_df, **(cell_exprs | entry_override))

    tables = {
        export: build_export_df(export)
        for export in EXPORTS
        if export.name in delivered_names
    }
    store.report(
        "workbook_extract",
        rows=write_raw_layer(store, tables, numbered),
        without_workbook=[name for name in EXPORT_NAMES if name not in delivered_names],
    )
    return staging_table.read()
