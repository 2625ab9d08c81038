"""Load the four dimension tables. Members are never deleted, and surrogate keys never change."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.periods import PERIOD_COLUMNS, fiscal_year_end
from ledgerloom.functions.sql import with_columns, to_aliased_columns, select_columns
from ledgerloom.operators.frames import create_local_df, union_all, with_totals
from ledgerloom.operators.merge import latest_per_key
from ledgerloom.operators.ranking import with_row_number
from ledgerloom.schemas import BALANCE_SHEET, CASH_FLOW, PROFIT_LOSS, Export
from ledgerloom.sources.store import WriteStats, Store
from ledgerloom.warehouse.model import (
    DIM_COMPANY,
    DIM_HEALTH_LABEL,
    DIM_SECTOR,
    DIM_YEAR,
)

# Rows of the health label dimension: id, name, minimum score, maximum score, colour. The bands
# are five equal ranges for charts; scoring uses its own thresholds.
HEALTH_BANDS = (
    (1, "EXCELLENT", 80, 100, "#22c55e"),
    (2, "GOOD", 60, 80, "#84cc16"),
    (3, "AVERAGE", 40, 60, "#f59e0b"),
    (4, "WEAK", 20, 40, "#f97316"),
    (5, "POOR", 0, 20, "#ef4444"),
)

# When raw variants of a period label conflict, use the first row, taking statements in this order.
_STATEMENT_PRECEDENCE = (BALANCE_SHEET, PROFIT_LOSS, CASH_FLOW)


def append_new_members(
    dimension_df: DataFrame,
    members_df: DataFrame,
    natural_key: str,
    id_column: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Append new members to a dimension, assigning ids after its current maximum in `order_by` order."""
    new_df = with_row_number(
        members_df.join(dimension_df.select(natural_key), natural_key, "left_anti"),
        order_by,
    )
    new_df = with_totals(
        new_df,
        dimension_df.agg(
            *to_aliased_columns(_last_id=f"coalesce(max({id_column}), 0)")
        ),
    )
    new_df = select_columns(
        new_df, *members_df.columns, **{id_column: "int(_last_id + position)"}
    )
    return union_all([dimension_df, new_df])


def get_distinct_periods(statements: Mapping[Export, DataFrame]) -> DataFrame:
    """Return one row per period label in the given clean statements.

    Only `is_half_year` can differ within a label: `2024.5` and `Sep 2024` are the same period.
    """
    periods_df = union_all(
        select_columns(
            df,
            *PERIOD_COLUMNS,
            "source_id",
            precedence=str(_STATEMENT_PRECEDENCE.index(statement)),
        )
        for statement, df in statements.items()
    )
    first_ids_df = periods_df.groupBy(*PERIOD_COLUMNS, "precedence").agg(
        *to_aliased_columns(first_id="min(source_id)")
    )
    grouped_by_label = first_ids_df.groupBy(
        "year_label", "fiscal_year", "sort_order", "is_ttm"
    )
    half_year_expr = "min_by(is_half_year, struct(precedence, first_id))"
    deduplicated_df = grouped_by_label.agg(
        *to_aliased_columns(
            is_half_year=f"if(year_label IS NULL, NULL, {half_year_expr})"
        )
    )
    return deduplicated_df.filter("is_half_year IS NOT NULL")


def extend_year_dimension(dimension_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Add new periods to the year dimension and backfill null `year_date` values."""
    years_df = append_new_members(
        dimension_df, periods_df, "year_label", "year_id", ["sort_order", "year_label"]
    )
    return with_columns(
        years_df, year_date=f"coalesce(year_date, {fiscal_year_end('fiscal_year')})"
    )


def load_years(store: Store, statements: Mapping[Export, DataFrame]) -> None:
    """Add the periods of the given clean statements to the year dimension."""
    table = store.table(DIM_YEAR)
    rows_before = table.count()
    rows_after = table.replace(
        extend_year_dimension(table.read(), get_distinct_periods(statements))
    )
    store.report(
        DIM_YEAR.name,
        **WriteStats(rows_before, rows_after - rows_before, rows_after)._asdict(),
    )


def load_sectors(store: Store, companies: DataFrame) -> None:
    """Add the sectors of the clean companies to the sector dimension."""
    table = store.table(DIM_SECTOR)
    sector_names_df = (
        companies.filter("symbol IS NOT NULL")
        .selectExpr("sector AS sector_name")
        .distinct()
    )
    rows_before = table.count()
    sectors_df = append_new_members(
        table.read(), sector_names_df, "sector_name", "sector_id", ["sector_name"]
    )
    rows_after = table.replace(sectors_df)
    store.report(
        DIM_SECTOR.name,
        **WriteStats(rows_before, rows_after - rows_before, rows_after)._asdict(),
    )


def get_latest_companies(companies: DataFrame) -> DataFrame:
    """Return the latest record for each symbol in the clean company master."""
    return latest_per_key(
        companies.filter("symbol IS NOT NULL"), ["symbol"], ["source_id"]
    )


def load_companies(store: Store, companies: DataFrame) -> WriteStats:
    """Upsert the clean companies by symbol."""
    stats = store.table(DIM_COMPANY).upsert(get_latest_companies(companies))
    store.report(DIM_COMPANY.name, **stats._asdict())
    return stats


def load_health_bands(store: Store, bands: Sequence[tuple] = HEALTH_BANDS) -> None:
    """Upsert the health label dimension by name."""
    bands_df = create_local_df(store.spark, bands, DIM_HEALTH_LABEL.columns)
    store.report(
        DIM_HEALTH_LABEL.name,
        **store.table(DIM_HEALTH_LABEL).upsert(bands_df)._asdict(),
    )
