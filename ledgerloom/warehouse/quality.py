"""Data quality: pre-load audits of the raw exports and post-load checks of the warehouse."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.functions.cells import (
    number,
    null_if_missing,
    seller_period,
    trim_whitespace,
)
from ledgerloom.functions.periods import with_period_columns
from ledgerloom.functions.sql import (
    with_columns,
    literal,
    to_aliased_columns,
    select_columns,
)
from ledgerloom.operators.frames import create_local_df, union_all
from ledgerloom.schemas import (
    ANALYSIS,
    ANNUAL_REPORTS,
    COMPANIES,
    EXPORT_NAMES,
    EXPORTS,
    VENDOR_TEXT_COLUMNS,
    STATEMENTS,
    Export,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.store import Store
from ledgerloom.warehouse.cleaning import TableProvider
from ledgerloom.warehouse.dimensions import HEALTH_BANDS
from ledgerloom.warehouse.model import (
    DIM_COMPANY,
    DIM_HEALTH_LABEL,
    DIM_YEAR,
    STATEMENT_FACTS,
)

log = logging.getLogger(__name__)

MIN_COMPANIES = 80
MAX_KEY_LENGTH = 20
MAX_REPORT_YEAR_LENGTH = 10

CHECK_COLUMNS = {
    "check_name": "string",
    "observed": "bigint",
    "status": "string",
    "all_passed": "boolean",
}


class QualityCheck(NamedTuple):
    """A named check that applies a predicate to a DataFrame's row count."""

    name: str
    rows: DataFrame
    passes: Callable[[int], bool]


def build_warehouse_checks(
    store: Store, min_companies: int = MIN_COMPANIES
) -> list[QualityCheck]:
    """Build checks for company count, orphaned facts, unique sort order and health label count."""
    companies_df = store.read(DIM_COMPANY)
    duplicate_sort_orders_df = (
        store.read(DIM_YEAR).groupBy("sort_order").count().filter("count > 1")
    )
    orphan_checks = [
        QualityCheck(
            f"{fact.name.removeprefix('fact_')}_orphans",
            store.read(fact).join(companies_df, "symbol", "left_anti"),
            lambda n: n == 0,
        )
        for fact in STATEMENT_FACTS.values()
    ]
    return [
        QualityCheck("company_count", companies_df, lambda n: n >= min_companies),
        *orphan_checks,
        QualityCheck("sort_order_unique", duplicate_sort_orders_df, lambda n: n == 0),
        QualityCheck(
            "health_label_count",
            store.read(DIM_HEALTH_LABEL),
            lambda n: n == len(HEALTH_BANDS),
        ),
    ]


def run_quality_checks(store: Store, min_companies: int = MIN_COMPANIES) -> DataFrame:
    """Check the stored tables and report each result. A failed check doesn't raise."""
    checks = build_warehouse_checks(store, min_companies)
    counts = run_concurrently(store.spark, (check.rows.count for check in checks))
    results = [
        (c.name, n, "PASS" if c.passes(n) else "FAIL") for c, n in zip(checks, counts)
    ]
    failed = [name for name, _, status in results if status == "FAIL"]
    if failed:
        log.warning("Quality checks failed: %s", ", ".join(failed))
    store.report("quality_checks", results=results, all_passed=not failed)
    return create_local_df(
        store.spark, [(*result, not failed) for result in results], CHECK_COLUMNS
    )


def _get_listed_symbols(read_raw: TableProvider) -> DataFrame:
    return select_columns(
        read_raw(COMPANIES), symbol=null_if_missing("symbol")
    ).distinct()


def unknown_symbols(read_raw: TableProvider) -> DataFrame:
    """Return each export's symbols missing from the company master, with row count and id range."""
    references_df = union_all(
        select_columns(
            read_raw(export),
            "id",
            table_name=literal(export.name),
            symbol=null_if_missing("company_id"),
        )
        for export in EXPORTS
        if export is not COMPANIES
    )
    symbols_df = (
        references_df.filter("symbol IS NOT NULL")
        .groupBy("table_name", "symbol")
        .agg(
            *to_aliased_columns(
                row_count="count(*)", first_id="min(id)", last_id="max(id)"
            )
        )
    )
    return symbols_df.join(_get_listed_symbols(read_raw), "symbol", "left_anti").select(
        symbols_df.columns
    )


def _flag_row_violations(df: DataFrame, export: Export) -> DataFrame:
    """Return each raw row's key with flags for row-level constraint violations."""
    df = with_columns(df, symbol=null_if_missing(export.symbol_column))
    period_expr = "''"
    too_long_exprs = [f"length(symbol) > {MAX_KEY_LENGTH}"]
    if export in STATEMENTS:
        df = with_period_columns(df)
        period_expr = "year_label"
        too_long_exprs.append(f"length(year_label) > {MAX_KEY_LENGTH}")
    elif export is ANALYSIS:
        period_expr = f"coalesce({', '.join(map(seller_period, VENDOR_TEXT_COLUMNS))})"
    elif export is ANNUAL_REPORTS:
        too_long_exprs.append(
            f"length({trim_whitespace('year')}) > {MAX_REPORT_YEAR_LENGTH}"
        )
    bad_number_exprs = [
        f"({null_if_missing(c)} IS NOT NULL AND {number(c)} IS NULL)"
        for c in export.numbers
    ]
    return select_columns(
        df,
        "symbol",
        table_name=literal(export.name),
        has_key=str(export in (COMPANIES, *STATEMENTS, ANALYSIS)),
        period=period_expr,
        bad_number=" OR ".join(bad_number_exprs) or "false",
        too_long=" OR ".join(too_long_exprs),
    )


def count_constraint_violations(read_raw: TableProvider) -> DataFrame:
    """Count each export's raw rows violating primary key, foreign key, type or length constraints."""
    flagged_df = union_all(
        _flag_row_violations(read_raw(export), export) for export in EXPORTS
    )
    key_counts_df = flagged_df.groupBy("table_name", "has_key", "symbol", "period").agg(
        *to_aliased_columns(
            n="count(*)",
            bad_number="count_if(bad_number)",
            too_long="count_if(too_long)",
        )
    )
    key_counts_df = key_counts_df.join(
        with_columns(_get_listed_symbols(read_raw), listed="true"), "symbol", "left"
    )
    has_complete_key = "has_key AND symbol IS NOT NULL AND period IS NOT NULL"
    counts_df = key_counts_df.groupBy("table_name").agg(
        *to_aliased_columns(
            row_count="sum(n)",
            missing_symbol="sum(n) FILTER (WHERE symbol IS NULL)",
            unknown_symbol="sum(n) FILTER (WHERE symbol IS NOT NULL AND listed IS NULL)",
            missing_period="sum(n) FILTER (WHERE period IS NULL)",
            duplicate_key=f"sum(n - 1) FILTER (WHERE {has_complete_key})",
            bad_number="sum(bad_number)",
            too_long="sum(too_long)",
        )
    )
    table_names_df = create_local_df(
        flagged_df.sparkSession, list(zip(EXPORT_NAMES)), {"table_name": "string"}
    )
    return table_names_df.join(counts_df, "table_name", "left").fillna(0)
