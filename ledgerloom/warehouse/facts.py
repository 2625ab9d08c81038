"""Load fact tables from cleaned rows. The dimensions must be loaded first.

Each load quarantines invalid rows under `rejected/<table>` with a rejection reason, and reconciles
its row counts against the input.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from ledgerloom.functions.ratios import RATIOS, with_ratios
from ledgerloom.functions.sql import (
    with_columns,
    case_when,
    literal,
    to_aliased_columns,
    select_columns,
)
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import broadcast_or_salted_join
from ledgerloom.operators.merge import (
    KeyStats,
    repartition_unless_skewed,
    latest_per_key,
)
from ledgerloom.schemas import Export
from ledgerloom.session import run_concurrently
from ledgerloom.sources.store import WriteStats, Store, TableSpec
from ledgerloom.warehouse.backlog import MergeOnReadTable
from ledgerloom.warehouse.model import (
    DIM_COMPANY,
    DIM_YEAR,
    FACT_ANALYSIS,
    FACT_DOCUMENTS,
    FACT_COLUMN_RENAMES,
    FACT_PROS_CONS,
    STATEMENT_FACTS,
)

MANUAL_SOURCE = "MANUAL"

UNKNOWN_SYMBOLS = TableSpec(
    "rejected",
    "unknown_symbols",
    {"table_name": "string", "symbol": "string", "row_count": "bigint"},
)


class LoadAudit(NamedTuple):
    """Row count reconciliation for a table load: offered = rejected + superseded + loaded."""

    table_name: str
    rows_offered: int
    rows_rejected: int
    rows_superseded: int
    rows_loaded: int

    @classmethod
    def of(
        cls, table: TableSpec, offered: int, rejected: int, loaded: int
    ) -> "LoadAudit":
        return cls(table.name, offered, rejected, offered - rejected - loaded, loaded)


def get_latest_statement_rows(rows: DataFrame, statement: Export) -> DataFrame:
    """Deduplicate cleaned statement rows, keeping the latest per symbol and period."""
    # Recomputing the ratios is cheaper than shuffling them.
    amounts_df = rows.drop(*RATIOS[statement]).filter("symbol IS NOT NULL")
    latest_df = latest_per_key(amounts_df, ["symbol", "year_label"], ["source_id"])
    return with_ratios(latest_df.filter("sort_order IS NOT NULL"), statement)


def get_latest_vendor_metrics(rows: DataFrame) -> DataFrame:
    """Deduplicate cleaned vendor metrics, keeping the latest per symbol and period."""
    valid_df = rows.filter("symbol IS NOT NULL AND period IS NOT NULL")
    return latest_per_key(valid_df, ["symbol", "period"], ["source_id"])


def get_rejected_table_spec(fact: TableSpec) -> TableSpec:
    """Return the spec of the quarantine table for rows rejected by a fact table's last load."""
    columns = {"source_id": "bigint", "symbol": "string", "reason": "string"}
    return TableSpec("rejected", fact.name, columns)


def _join_companies(store: Store, rows: DataFrame, how: str) -> DataFrame:
    """Join cleaned rows, which may be skewed by symbol, to the company dimension."""
    companies = store.table(DIM_COMPANY)
    listed_df = select_columns(companies.read(), "symbol", _listed="true")
    return broadcast_or_salted_join(
        rows, listed_df, companies.count(), "symbol", spread_by="source_id", how=how
    )


def _filter_listed_companies(store: Store, latest_df: DataFrame) -> DataFrame:
    """Filter deduplicated rows (only a few per symbol) to symbols in the company dimension."""
    return latest_df.join(
        store.read(DIM_COMPANY).select("symbol"), "symbol", "left_semi"
    )


def _quarantine_rejected_rows(
    store: Store, fact: TableSpec, rows: DataFrame, period: str | None
) -> tuple[int, dict[str, int]]:
    """Write rejected rows to the quarantine table, with the first failed rule as `reason`.

    Returns the input row count and the rejected count per reason, both computed in the same pass.
    """
    rules = {"symbol IS NULL": "missing_symbol", "_listed IS NULL": "unknown_symbol"}
    if period:
        rules[f"{period} IS NULL"] = "missing_period"
    reason = case_when({condition: literal(name) for condition, name in rules.items()})
    flagged_df = select_columns(
        _join_companies(store, rows, "left"), "source_id", "symbol", reason=reason
    )
    count_exprs = {name: f"count_if(reason = '{name}')" for name in rules.values()}
    observation = Observation()
    flagged_df = flagged_df.observe(
        observation, *to_aliased_columns(offered="count(*)", **count_exprs)
    )
    store.table(get_rejected_table_spec(fact)).replace(
        flagged_df.filter("reason IS NOT NULL")
    )
    metrics = observation.get
    return metrics["offered"], {
        name: metrics[name] for name in sorted(count_exprs) if metrics[name]
    }


def report_unknown_symbols(store: Store) -> None:
    """Write the unknown symbols rejected by the last load, for the company master's maintainers."""
    rejected_df = union_all(
        with_columns(
            store.read(get_rejected_table_spec(fact)), table_name=literal(fact.name)
        )
        for fact in (
            *STATEMENT_FACTS.values(),
            FACT_ANALYSIS,
            FACT_PROS_CONS,
            FACT_DOCUMENTS,
        )
    )
    grouped = rejected_df.filter("reason = 'unknown_symbol'").groupBy(
        "table_name", "symbol"
    )
    store.table(UNKNOWN_SYMBOLS).replace(
        grouped.agg(*to_aliased_columns(row_count="count(*)"))
    )


def _write_with_audit(
    store: Store,
    fact: TableSpec,
    offered: DataFrame,
    write: Callable[[], WriteStats],
    period: str | None = None,
) -> LoadAudit:
    """Write a fact table while concurrently counting input rows and quarantining rejected ones."""
    quarantine = partial(_quarantine_rejected_rows, store, fact, offered, period)
    write_stats, (input_count, reason_counts) = run_concurrently(
        store.spark, [write, quarantine]
    )
    audit = LoadAudit.of(
        fact, input_count, sum(reason_counts.values()), write_stats.rows_upserted
    )
    store.report(
        fact.name,
        **audit._asdict(),
        **write_stats._asdict(),
        rejected_for=reason_counts,
    )
    return audit


def build_statement_facts(
    store: Store, rows: DataFrame, statement: Export
) -> DataFrame:
    """Build facts from the latest cleaned statement rows of listed companies, adding `year_id`."""
    year_ids_df = store.read(DIM_YEAR).select("year_label", "year_id")
    valid_df = _filter_listed_companies(
        store, get_latest_statement_rows(rows, statement)
    )
    return valid_df.join(year_ids_df, "year_label").withColumnsRenamed(
        FACT_COLUMN_RENAMES
    )


def get_statement_table(store: Store, statement: Export) -> MergeOnReadTable:
    """Return a statement's fact table. Streamed rows only replace rows with a lower `source_id`."""
    return MergeOnReadTable(store, STATEMENT_FACTS[statement], newest=["source_id"])


def read_statement_facts(store: Store, statement: Export) -> DataFrame:
    """Read a statement's fact table joined to the period dimension."""
    years_df = store.read(DIM_YEAR).drop("fiscal_year")
    return get_statement_table(store, statement).read().join(years_df, "year_id")


def load_statement(
    store: Store, rows: DataFrame, statement: Export, sizes: KeyStats | None = None
) -> LoadAudit:
    """Upsert a statement by symbol and period, using the latest restatement in the delivery."""
    table = get_statement_table(store, statement).folded()
    facts_df = build_statement_facts(
        store, repartition_unless_skewed(rows, "symbol", sizes), statement
    )
    return _write_with_audit(
        store, table.spec, rows, lambda: table.upsert(facts_df), period="year_label"
    )


def load_seller_figures(store: Store, rows: DataFrame) -> LoadAudit:
    """Upsert vendor metrics into the analysis table by symbol and period."""
    table = store.table(FACT_ANALYSIS)
    facts_df = with_columns(
        _filter_listed_companies(store, get_latest_vendor_metrics(rows)),
        computed="false",
    )
    return _write_with_audit(
        store, table.spec, rows, lambda: table.upsert(facts_df), period="period"
    )


def load_remarks(store: Store, rows: DataFrame) -> LoadAudit:
    """Overwrite the manual remarks partition, preserving generated remarks."""
    table = store.table(FACT_PROS_CONS)
    valid_df = _join_companies(store, rows, "left_semi")
    facts_df = with_columns(
        valid_df, source=literal(MANUAL_SOURCE), dimension="NULL", confidence="NULL"
    )

    def write() -> WriteStats:
        rows_before = table.count()
        rows_written = table.replace(facts_df, [MANUAL_SOURCE])
        return WriteStats(rows_before, rows_written, table.count())

    return _write_with_audit(store, table.spec, rows, write)


def load_report_links(store: Store, rows: DataFrame) -> LoadAudit:
    """Overwrite all annual report links."""
    table = store.table(FACT_DOCUMENTS)

    def write() -> WriteStats:
        rows_before = table.count()
        rows_written = table.replace(_join_companies(store, rows, "left_semi"))
        return WriteStats(rows_before, rows_written, rows_written)

    return _write_with_audit(store, table.spec, rows, write)
