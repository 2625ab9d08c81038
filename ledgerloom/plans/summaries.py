"""Per-company summaries of the warehouse contents after a job has run."""

from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.anomalies.flags import ISOLATION_FOREST, Z_SCORE
from ledgerloom.functions.sql import literal, select_columns
from ledgerloom.growth.trends import TREND_METRICS
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.series import aggregate_by_symbol, value_where
from ledgerloom.scoring.insights import GENERATED_SOURCE
from ledgerloom.sources.store import Store
from ledgerloom.warehouse import model
from ledgerloom.warehouse.facts import MANUAL_SOURCE
from ledgerloom.warehouse.redelivery import PERIOD_CHANGES


def _companies_with_counts(store: Store, /, **tables: DataFrame) -> DataFrame:
    """Return each listed company with its row count in each of the given tables."""
    union_df = union_all(
        select_columns(df, "symbol", kind=literal(name)) for name, df in tables.items()
    )
    counts_df = aggregate_by_symbol(
        union_df, **{name: f"count_if(kind = '{name}')" for name in tables}
    )
    companies_df = store.read(model.DIM_COMPANY).select("symbol", "sector")
    return companies_df.join(counts_df, "symbol", "left").fillna(0, list(tables))


def company_inventory(store: Store, scores_df: DataFrame) -> DataFrame:
    """Return each listed company's row count per loaded table and its score, if any."""
    pros_cons_table = store.table(model.FACT_PROS_CONS)
    tables = {
        **{
            f"{fact.name.removeprefix('fact_')}_rows": store.read(fact)
            for fact in model.STATEMENT_FACTS.values()
        },
        "analysis_rows": store.read(model.FACT_ANALYSIS),
        "report_rows": store.read(model.FACT_DOCUMENTS),
        "manual_insights": pros_cons_table.read([MANUAL_SOURCE]),
        "ml_insights": pros_cons_table.read([GENERATED_SOURCE]),
    }
    inventory_df = _companies_with_counts(store, **tables).join(
        scores_df, "symbol", "left"
    )
    return inventory_df.select(
        "symbol", "sector", *tables, "overall_score", "health_label"
    )


def flags_and_trends(store: Store) -> DataFrame:
    """Summarise the stored z-score flags and both trend directions for each listed company."""
    flags_df = aggregate_by_symbol(
        store.table(model.FACT_ANOMALY_FLAGS).read([Z_SCORE]),
        zscore_flags="count(*)",
        last_flagged_year="max(fiscal_year)",
    )
    trend_exprs = {
        metric: value_where("trend", f"metric = '{metric}'") for metric in TREND_METRICS
    }
    trends_df = aggregate_by_symbol(store.read(model.FACT_TREND_LABELS), **trend_exprs)
    companies_df = store.read(model.DIM_COMPANY).select("symbol", "sector")
    summary_df = companies_df.join(flags_df, "symbol", "left").join(
        trends_df, "symbol", "left"
    )
    return summary_df.fillna(0, ["zscore_flags"])


def flags_and_peers(store: Store) -> DataFrame:
    """Return each listed company's health label, anomaly flags, peer counts and closest peer."""
    flags_table = store.table(model.FACT_ANOMALY_FLAGS)
    peers_df = store.read(model.FACT_PEER_MAPPING)
    companies_df = _companies_with_counts(
        store,
        zscore_flags=flags_table.read([Z_SCORE]),
        forest_flags=flags_table.read([ISOLATION_FOREST]),
        peer_count=peers_df,
        peer_of=select_columns(peers_df, symbol="peer_symbol"),
    )
    closest_peer_exprs = {
        "closest_peer": "min_by(peer_symbol, peer_rank)",
        "closest_similarity": "min_by(similarity_score, peer_rank)",
    }
    scores_table = store.table(model.FACT_SCORES)
    for df in (
        scores_table.read(scores_table.slices()[-1:]),
        aggregate_by_symbol(peers_df, **closest_peer_exprs),
    ):
        companies_df = companies_df.join(df, "symbol", "left")
    count_exprs = (
        "zscore_flags",
        "forest_flags > 0 AS forest_flag",
        "peer_count",
        "peer_of",
    )
    return companies_df.selectExpr(
        "symbol", "sector", "health_label", *count_exprs, *closest_peer_exprs
    )


def changes_and_scores(store: Store, run_date: date) -> DataFrame:
    """Return each listed company's changes in the last redelivery, with scores before and after."""
    pros_cons_table = store.table(model.FACT_PROS_CONS)
    scores_table = store.table(model.FACT_SCORES)
    tables = {
        "analysis_rows": store.read(model.FACT_ANALYSIS),
        "report_rows": store.read(model.FACT_DOCUMENTS),
        "manual_pros": pros_cons_table.read([MANUAL_SOURCE]).filter("is_pro"),
        "manual_cons": pros_cons_table.read([MANUAL_SOURCE]).filter("NOT is_pro"),
        "ml_insights": pros_cons_table.read([GENERATED_SOURCE]),
    }
    earlier_dates = [day for day in scores_table.slices() if day < run_date.isoformat()]
    previous_df = select_columns(
        scores_table.read(earlier_dates[-1:]), "symbol", previous_score="overall_score"
    )
    companies_df = _companies_with_counts(store, **tables)
    companies_df = companies_df.join(
        store.read(PERIOD_CHANGES), "symbol", "left"
    ).fillna(0)
    for scores_df in (previous_df, scores_table.read([run_date.isoformat()])):
        companies_df = companies_df.join(scores_df, "symbol", "left")
    score_columns = ("previous_score", "overall_score", "health_label")
    return companies_df.select(*PERIOD_CHANGES.columns, *tables, *score_columns)


def growth_and_health(store: Store, scores_df: DataFrame) -> DataFrame:
    """Return each scored company's stored three-year CAGRs alongside its scores."""
    cagr_3y_df = select_columns(
        store.read(model.FACT_ANALYSIS).filter("period = '3Y'"),
        "symbol",
        sales_cagr_3y="double(compounded_sales_growth_pct)",
        stock_cagr_3y="double(stock_price_cagr_pct)",
    )
    companies_df = store.read(model.DIM_COMPANY).select("symbol", "sector")
    health_df = scores_df.select(
        "symbol", "growth_score", "overall_score", "health_label"
    )
    return companies_df.join(cagr_3y_df, "symbol", "left").join(health_df, "symbol")
