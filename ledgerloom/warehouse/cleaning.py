"""Parse text exports into typed rows. Cleaning drops no rows; filtering happens during the load.

Every clean table has `symbol` and `source_id`, the entry number of the source row.
"""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.cells import (
    number,
    null_if_missing,
    seller_period,
    seller_value,
    trim_whitespace,
)
from ledgerloom.functions.periods import PERIOD_COLUMNS, with_period_columns
from ledgerloom.functions.ratios import RATIOS, get_ratio_column_types, with_ratios
from ledgerloom.functions.sql import (
    with_columns,
    explode_records,
    literal,
    to_aliased_columns,
    select_columns,
)
from ledgerloom.operators.frames import create_empty_df, union_all
from ledgerloom.operators.joins import broadcast_or_salted_join
from ledgerloom.operators.series import aggregate_by_symbol
from ledgerloom.schemas import (
    AMOUNT_TYPE,
    ANALYSIS,
    ANNUAL_REPORTS,
    COMPANIES,
    EXPORTS,
    REMARKS,
    SECTOR_MAP,
    VENDOR_TEXT_COLUMNS,
    VENDOR_METRICS,
    STATEMENTS,
    Export,
    columns_of_type,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.scratch import staged
from ledgerloom.sources.store import Store, TableSpec
from ledgerloom.warehouse.dimensions import get_distinct_periods, extend_year_dimension
from ledgerloom.warehouse.model import DIM_COMPANY, DIM_YEAR

# Returns the raw or clean DataFrame for an export, regardless of where it is stored.
TableProvider = Callable[[Export], DataFrame]

UNMAPPED_SECTOR = "Other"

_SOURCE_COLUMNS = {"source_id": "bigint", "symbol": "string"}
_CLEAN_COLUMNS = {
    COMPANIES: DIM_COMPANY.columns,
    **{
        s: PERIOD_COLUMNS
        | columns_of_type(AMOUNT_TYPE, *s.numbers)
        | get_ratio_column_types(s)
        for s in STATEMENTS
    },
    ANALYSIS: {"period": "string"} | columns_of_type(AMOUNT_TYPE, *VENDOR_METRICS),
    REMARKS: {"is_pro": "boolean", "text": "string"},
    ANNUAL_REPORTS: columns_of_type("string", "year", "annual_report_url"),
}
CLEAN_TABLES = {
    e: TableSpec("clean", e.name, _SOURCE_COLUMNS | _CLEAN_COLUMNS[e]) for e in EXPORTS
}
CLEAN_SECTOR_MAPPING = TableSpec(
    "clean", "sector_mapping", columns_of_type("string", "symbol", "sector")
)
CLEAN_YEARS = TableSpec("clean", DIM_YEAR.name, DIM_YEAR.columns)


def clean(raw: DataFrame, export: Export) -> DataFrame:
    """Parse a raw export into typed rows."""
    rows = with_columns(
        raw, source_id=export.entry_column, symbol=null_if_missing(export.symbol_column)
    )
    if export in STATEMENTS:
        return _clean_statement(rows, export)
    cleaners = {
        COMPANIES: _clean_companies,
        ANALYSIS: _clean_vendor_metrics,
        REMARKS: _clean_pros_cons,
        ANNUAL_REPORTS: _clean_report_links,
    }
    return cleaners[export](rows)


def _build_numeric_exprs(export: Export) -> dict[str, str]:
    return {name: number(name) for name in export.numbers}


def _clean_companies(rows: DataFrame) -> DataFrame:
    text_exprs = {
        name: null_if_missing(name)
        for name in COMPANIES.leading_columns
        if name != "symbol"
    }
    text_exprs["company_name"] = trim_whitespace(text_exprs["company_name"])
    return select_columns(
        rows, *_SOURCE_COLUMNS, **text_exprs, **_build_numeric_exprs(COMPANIES)
    )


def _clean_statement(rows: DataFrame, statement: Export) -> DataFrame:
    typed_df = select_columns(
        with_period_columns(rows),
        *_SOURCE_COLUMNS,
        *PERIOD_COLUMNS,
        **_build_numeric_exprs(statement),
    )
    return with_ratios(typed_df, statement)


def _clean_vendor_metrics(rows: DataFrame) -> DataFrame:
    """Parse the four vendor metrics, taking their period from the first cell that has one."""
    period_expr = f"coalesce({', '.join(map(seller_period, VENDOR_TEXT_COLUMNS))})"
    metric_exprs = dict(zip(VENDOR_METRICS, map(seller_value, VENDOR_TEXT_COLUMNS)))
    return select_columns(rows, *_SOURCE_COLUMNS, period=period_expr, **metric_exprs)


def _clean_pros_cons(rows: DataFrame) -> DataFrame:
    """Unpivot pros and cons into one row each, skipping missing values."""
    unpivot_expr = explode_records(
        {"is_pro": is_pro, "text": trim_whitespace(null_if_missing(column))}
        for column, is_pro in (("pros", "true"), ("cons", "false"))
    )
    return rows.selectExpr(*_SOURCE_COLUMNS, unpivot_expr).filter("text IS NOT NULL")


def _clean_report_links(rows: DataFrame) -> DataFrame:
    url = null_if_missing("annual_report_url")
    return select_columns(
        rows,
        *_SOURCE_COLUMNS,
        year=trim_whitespace(null_if_missing("year")),
        annual_report_url=url,
    )


def with_sector(companies_df: DataFrame, sector_map_df: DataFrame) -> DataFrame:
    """Add a `sector` column to the clean company master."""
    joined_df = broadcast_or_salted_join(
        companies_df,
        sector_map_df,
        sector_map_df.count(),
        "symbol",
        "source_id",
        "left",
    )
    return with_columns(joined_df, sector=f"coalesce(sector, '{UNMAPPED_SECTOR}')")


def build_company_lookup(
    companies_df: DataFrame, sector_map_df: DataFrame
) -> DataFrame:
    """Return the latest record for each company in the master, with its sector.

    Aggregating the union of both tables avoids a join. It also keeps Spark's size estimate for the
    result small; after a join, the optimizer would broadcast the statements instead of this lookup.
    """
    latest_exprs = {
        c: f"max_by({c}, source_id)" for c in companies_df.columns if c != "symbol"
    }
    sector_expr = f"coalesce(max(sector), '{UNMAPPED_SECTOR}')"
    combined_df = union_all([companies_df.filter("symbol IS NOT NULL"), sector_map_df])
    return aggregate_by_symbol(combined_df, **latest_exprs, sector=sector_expr).filter(
        "source_id IS NOT NULL"
    )


def build_clean_layer(raw: TableProvider, sector_map_df: DataFrame) -> TableProvider:
    """Return a provider that computes clean tables on demand without storing them."""

    def build_table(export: Export) -> DataFrame:
        clean_df = clean(raw(export), export)
        return with_sector(clean_df, sector_map_df) if export is COMPANIES else clean_df

    return build_table


def cache_tables(provider: TableProvider) -> TableProvider:
    """Materialize each table on first use, so it is parsed once however many load steps read it."""
    return cache(lambda export: staged(provider(export)))


def clean_delivery(delivery: Delivery) -> TableProvider:
    """Clean a delivery for loading. Without a sector map, every company's sector is `Other`."""
    return cache_tables(
        build_clean_layer(delivery.read, delivery.read(SECTOR_MAP, optional=True))
    )


def read_clean_layer(store: Store) -> TableProvider:
    """Return a provider for the clean tables written by `write_clean_layer`."""
    return lambda export: store.read(CLEAN_TABLES[export])


def write_clean_layer(
    store: Store, raw: TableProvider, sector_map_df: DataFrame
) -> None:
    """Overwrite the seven clean tables, the sector mapping and the year dimension."""
    spark = store.spark
    build_table = build_clean_layer(raw, sector_map_df)
    read_table = read_clean_layer(store)

    def write_export(export: Export) -> int:
        return store.table(CLEAN_TABLES[export]).replace(build_table(export))

    def write_sector_mapping() -> int:
        mapping_df = (
            read_table(COMPANIES).select("symbol", "sector").dropna().distinct()
        )
        return store.table(CLEAN_SECTOR_MAPPING).replace(mapping_df)

    def write_years() -> int:
        periods_df = get_distinct_periods(
            {statement: read_table(statement) for statement in STATEMENTS}
        )
        years_df = extend_year_dimension(
            create_empty_df(spark, DIM_YEAR.columns), periods_df
        )
        return store.table(CLEAN_YEARS).replace(years_df)

    counts = run_concurrently(
        spark, (partial(write_export, export) for export in EXPORTS)
    )
    counts += run_concurrently(spark, [write_sector_mapping, write_years])
    table_names = [
        table.name for table in (*EXPORTS, CLEAN_SECTOR_MAPPING, CLEAN_YEARS)
    ]
    store.report("clean_layer", rows=dict(zip(table_names, counts)))


def read_clean_statements(store: Store) -> DataFrame:
    """Return the union of the three stored clean statements, with their period and ratio columns."""
    return union_all(
        select_columns(
            store.read(CLEAN_TABLES[statement]),
            f"{literal(statement.name)} AS table_name",
            "source_id AS id",
            "symbol",
            *PERIOD_COLUMNS,
            **{ratio: f"double({ratio})" for ratio in RATIOS[statement]},
        )
        for statement in STATEMENTS
    )


def count_period_labels(raw: TableProvider) -> DataFrame:
    """Return each distinct raw period label in the statements, with its parsed period and row count."""
    labels_df = union_all(raw(statement).select("year") for statement in STATEMENTS)
    grouped_by_label = labels_df.filter(
        f"{null_if_missing('year')} IS NOT NULL"
    ).groupBy(F.expr("year AS raw_year"))
    counts_df = with_period_columns(
        grouped_by_label.agg(*to_aliased_columns(row_count="count(*)")), "raw_year"
    )
    return counts_df.select("raw_year", *PERIOD_COLUMNS, "row_count")
