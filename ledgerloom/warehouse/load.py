"""Idempotent warehouse load: dimensions first, then facts."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import to_aliased_columns
from ledgerloom.operators.merge import with_merge_action
from ledgerloom.schemas import (
    ANALYSIS,
    ANNUAL_REPORTS,
    COMPANIES,
    EXPORTS,
    REMARKS,
    STATEMENTS,
    Export,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import staged
from ledgerloom.sources.store import Store
from ledgerloom.warehouse import dimensions, facts
from ledgerloom.warehouse.cleaning import TableProvider, clean
from ledgerloom.warehouse.facts import LoadAudit
from ledgerloom.warehouse.model import DIM_COMPANY, DIMENSIONS, FACTS, STATEMENT_FACTS
from ledgerloom.warehouse.outline import StatementProfile
from ledgerloom.warehouse.quality import run_quality_checks

_FACT_LOADERS = {
    **{
        statement: partial(facts.load_statement, statement=statement)
        for statement in STATEMENTS
    },
    ANALYSIS: facts.load_seller_figures,
    REMARKS: facts.load_remarks,
    ANNUAL_REPORTS: facts.load_report_links,
}
_POST_LOAD_STEPS = (facts.report_unknown_symbols, run_quality_checks)


def _load_company_master(store: Store, companies_df: DataFrame) -> LoadAudit:
    counts_df = companies_df.agg(
        *to_aliased_columns(offered="count(*)", rejected="count_if(symbol IS NULL)")
    )
    (input_count, rejected_count), write_stats, _ = run_concurrently(
        store.spark,
        [
            counts_df.first,
            partial(dimensions.load_companies, store, companies_df),
            partial(dimensions.load_sectors, store, companies_df),
        ],
    )
    return LoadAudit.of(
        DIM_COMPANY, input_count, rejected_count, write_stats.rows_upserted
    )


def _load_periods(
    store: Store, statement_dfs: Mapping[Export, DataFrame]
) -> StatementProfile:
    profile = StatementProfile(statement_dfs)
    dimensions.load_years(
        store, {export: profile.periods(export) for export in statement_dfs}
    )
    return profile


def load_tables(
    store: Store, clean_layer: TableProvider, exports: Sequence[Export]
) -> list[LoadAudit]:
    """Load the given exports. If they omit the company master, use the stored company dimension."""
    read_tasks = (partial(clean_layer, export) for export in exports)
    dfs = dict(zip(exports, run_concurrently(store.spark, read_tasks)))
    statement_dfs = {export: dfs[export] for export in exports if export in STATEMENTS}
    dimension_loads = [
        lambda: (
            [_load_company_master(store, dfs[COMPANIES])] if COMPANIES in dfs else []
        ),
        lambda: _load_periods(store, statement_dfs) if statement_dfs else None,
    ]
    audits, profile = run_concurrently(store.spark, dimension_loads)
    fact_loads = {
        e: partial(loader, store, dfs[e])
        for e, loader in _FACT_LOADERS.items()
        if e in dfs
    }
    fact_loads |= {
        e: partial(fact_loads[e], sizes=profile.sizes(e)) for e in statement_dfs
    }
    return audits + run_concurrently(store.spark, fact_loads.values())


def load_warehouse(
    store: Store, clean_layer: TableProvider, exports: Sequence[Export] = EXPORTS
) -> list[LoadAudit]:
    """Create any missing star schema tables, load the exports and run the quality checks."""
    run_concurrently(
        store.spark, (store.table(spec).create_if_absent for spec in DIMENSIONS + FACTS)
    )
    dimensions.load_health_bands(store)
    audits = load_tables(store, clean_layer, exports)
    run_concurrently(store.spark, [partial(step, store) for step in _POST_LOAD_STEPS])
    return audits


def upsert_delivery(store: Store, raw_df: DataFrame, statement: Export) -> DataFrame:
    """Upsert an incremental statement delivery and return the table with each row's merge `action`.

    An incoming row replaces the existing one even if its `source_id` is lower.
    """
    fact = STATEMENT_FACTS[statement]
    before_df = facts.get_statement_table(store, statement).read()
    clean_df = staged(clean(raw_df, statement))
    load_tables(store, lambda _: clean_df, [statement])
    updates_df = facts.build_statement_facts(store, clean_df, statement)
    after_df = facts.read_statement_facts(store, statement)
    return with_merge_action(after_df, before_df, updates_df, fact.key)


def split_deliveries(
    landed_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those received before `cutoff` and those received at or after it."""
    is_before_cutoff = F.col("received_at") < F.lit(cutoff)
    return landed_df.filter(is_before_cutoff), landed_df.filter(~is_before_cutoff)
