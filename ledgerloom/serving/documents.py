"""Nested per-company documents: profiles and ordered statement series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.periods import TIME_ORDER
from ledgerloom.functions.sql import (
    with_columns,
    explode_records,
    literal,
    select_columns,
)
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import repartitioned_join
from ledgerloom.operators.ranking import top_n_rows
from ledgerloom.operators.series import aggregate_by_symbol
from ledgerloom.schemas import VENDOR_METRICS, to_ddl
from ledgerloom.serving.directory import SCORECARD_COLUMNS, select_listing_columns
from ledgerloom.similarity.peers import with_peer_details
from ledgerloom.warehouse.market import Market
from ledgerloom.warehouse.model import FACT_COLUMN_RENAMES, FACT_SCORES, STATEMENT_FACTS

REMARKS_PER_SIDE = 5


def _sorted_array_expr(item_expr: str, order_by: str, where: str = "true") -> str:
    """Build an aggregate expression that collects a small group into a sorted array."""
    return f"sort_array(collect_list(struct({order_by}, {item_expr} AS item)) FILTER (WHERE {where})).item"


def filter_by_symbol(df: DataFrame, symbol: str | None) -> DataFrame:
    """Return the rows for `symbol`, or all rows if it is None."""
    return df if symbol is None else df.filter(F.col("symbol") == symbol)


def build_profiles(
    directory: DataFrame,
    scores: DataFrame,
    remarks: DataFrame,
    peers: DataFrame,
    symbol: str | None = None,
) -> DataFrame:
    """Build a profile with score, top pros and cons, and peers for each company or for `symbol`.

    `scores` must have one row per company. Manual remarks, which have a `source_id`, sort first.
    """
    companies, scores, remarks, peers = (
        filter_by_symbol(df, symbol)
        for df in (select_listing_columns(directory), scores, remarks, peers)
    )
    sort_order = [F.asc_nulls_last("source_id"), "dimension"]
    # Repartition before collecting: partially aggregated lists would shuffle more bytes than the
    # few rows they contain.
    pros_cons_df = aggregate_by_symbol(
        top_n_rows(
            remarks, sort_order, REMARKS_PER_SIDE, by=["symbol", "is_pro"]
        ).repartition("symbol"),
        pros=_sorted_array_expr("text", "position", where="is_pro"),
        cons=_sorted_array_expr("text", "position", where="NOT is_pro"),
    )
    peer_struct = (
        "struct(peer_rank, peer_symbol, peer_name, peer_sector, similarity_score)"
    )
    peer_details_df = with_peer_details(peers, directory).repartition("symbol")
    peer_lists_df = aggregate_by_symbol(
        peer_details_df, peers=_sorted_array_expr(peer_struct, "peer_rank")
    )
    # Cast to a type with nullable fields, which Arrow requires for a nullable struct.
    scorecard_type = f"struct<{to_ddl({name: FACT_SCORES.columns[name] for name in SCORECARD_COLUMNS})}>"
    scorecards_df = select_columns(
        scores,
        "symbol",
        latest_score=f"CAST(({', '.join(SCORECARD_COLUMNS)}) AS {scorecard_type})",
    )

    for detail_df in (scorecards_df, pros_cons_df, peer_lists_df):
        companies = companies.join(detail_df, "symbol", "left")
    return with_columns(
        companies, **{n: f"coalesce({n}, array())" for n in ("pros", "cons", "peers")}
    )


def _pack_records(
    df: DataFrame, series_name: str, order_by: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Pack each row into a struct column named `series_name` that sorts by `order_by`."""
    record_expr = f"struct({', '.join(order_by)}, struct({', '.join(fields)}) AS item)"
    return select_columns(df, "symbol", **{series_name: record_expr})


def statement_series(market: Market, include_ttm: bool = True) -> DataFrame:
    """Return each listed company's three statements and growth metrics, one record per period.

    All four series share one shuffle, join and aggregation, and are serialized to JSON afterwards.
    """
    analysis_df = market.analysis.filter(f"{include_ttm} OR period != 'TTM'")
    series_dfs = [
        _pack_records(analysis_df, "analysis", ["period"], ["period", *VENDOR_METRICS])
    ]
    label_columns = {"analysis": "period"}
    for statement, fact in STATEMENT_FACTS.items():
        statement_df = market.current(statement).filter(f"{include_ttm} OR NOT is_ttm")
        fields = [
            "year_label",
            *(c for c in fact.columns if c not in (*fact.key, "source_id")),
        ]
        name = fact.name.removeprefix("fact_")
        series_dfs.append(
            _pack_records(
                statement_df.withColumnsRenamed(FACT_COLUMN_RENAMES),
                name,
                TIME_ORDER,
                fields,
            )
        )
        label_columns[name] = "year_label"

    # Use an inner join: Spark would push a semi join down into every branch of the union.
    symbols_df = market.companies.select("symbol")
    records_df = repartitioned_join(
        union_all(series_dfs), symbols_df, "symbol", market.size(STATEMENT_FACTS)
    )
    aggregated_df = aggregate_by_symbol(
        records_df, **{n: f"sort_array(collect_list({n})).item" for n in label_columns}
    )
    series_expr = explode_records(
        {
            "series": literal(name),
            "labels": f"{name}.{label_column}",
            "records": f"to_json({name}, map('ignoreNullFields', 'false'))",
        }
        for name, label_column in label_columns.items()
    )
    return aggregated_df.selectExpr("symbol", series_expr).filter("size(labels) > 0")
