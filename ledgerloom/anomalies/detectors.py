"""Z-score and isolation forest anomaly detectors, with views to compare and chart their results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import to_cents
from ledgerloom.functions.periods import TIME_ORDER
from ledgerloom.functions.sql import (
    with_columns,
    explode_records,
    case_when,
    literal,
    select_columns,
)
from ledgerloom.operators.forest import with_isolation_scores
from ledgerloom.operators.frames import union_all, with_totals
from ledgerloom.operators.ranking import exact_quantiles, top_n_rows
from ledgerloom.operators.series import (
    OVER_SYMBOL,
    means_per_symbol,
    aggregate_by_symbol,
    outer_join_on_symbol,
)
from ledgerloom.operators.vectors import standardisation_exprs, vector_length
from ledgerloom.schemas import BALANCE_SHEET, CASH_FLOW, PROFIT_LOSS, Export
from ledgerloom.session import checkpoint
from ledgerloom.warehouse.market import Market

Metrics = Mapping[Export, Sequence[str]]

Z_SCORE_THRESHOLD = 2.5
MIN_VALUES = 3
Z_SCORE_METRICS = {
    PROFIT_LOSS: ("sales", "net_profit", "operating_profit"),
    BALANCE_SHEET: ("borrowings",),
}

FOREST_NUM_TREES = 100
FOREST_SAMPLE_SIZE = 256
CONTAMINATION = 0.1
FOREST_FEATURES = {
    PROFIT_LOSS: ("sales", "net_profit", "operating_profit", "interest", "eps"),
    BALANCE_SHEET: ("borrowings", "total_assets", "debt_to_equity"),
    CASH_FLOW: ("operating_activity", "free_cash_flow"),
}


def z_score(amount_col: str) -> str:
    """Return a SQL window expression for the z-score of an amount within its symbol.

    Uses the sample standard deviation. The result is null if the series is constant or has fewer
    than `MIN_VALUES` non-null values.
    """
    cents = to_cents(amount_col)
    stddev = f"nullif(stddev_samp({cents}) {OVER_SYMBOL}, 0) / 100 + 1e-9"
    z_expr = f"({cents} - avg({cents}) {OVER_SYMBOL}) / 100 / ({stddev})"
    return f"if(count({amount_col}) {OVER_SYMBOL} >= {MIN_VALUES}, {z_expr}, NULL)"


def flag_z_score_outliers(
    statement_df: DataFrame,
    metrics: Sequence[str],
    threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Return one row per statement value whose absolute z-score is at least `threshold`."""
    scored_df = with_columns(
        statement_df, **{f"z_{metric}": z_score(metric) for metric in metrics}
    )
    unpivot_expr = explode_records(
        {"metric": literal(metric), "z": f"z_{metric}"} for metric in metrics
    )
    outliers_df = scored_df.selectExpr("symbol", "source_id", *TIME_ORDER, unpivot_expr)
    outliers_df = outliers_df.filter(F.abs("z") >= threshold)
    return with_columns(
        outliers_df, z_score="round(z, 3)", direction="if(z > 0, 'spike', 'drop')"
    ).drop("z")


def detect_z_score_anomalies(
    market: Market,
    metrics: Metrics = Z_SCORE_METRICS,
    threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Return the z-score flags for all symbols in the market."""
    return union_all(
        flag_z_score_outliers(market.dated(s), columns, threshold)
        for s, columns in metrics.items()
    )


def detect_isolation_forest_anomalies(
    market: Market, contamination: float = CONTAMINATION, seed: int = 42
) -> DataFrame:
    """Score each symbol's mean metrics with an isolation forest and flag the outliers.

    `contamination` is the fraction of symbols to flag. A lower `iso_score` is more anomalous.
    `distance` is the norm of the standardised feature vector.
    """
    means_df = outer_join_on_symbol(
        means_per_symbol(
            market.dated(statement), dict(zip(columns, columns)), market.ordered
        )
        for statement, columns in FOREST_FEATURES.items()
    )
    means_df = checkpoint(means_df.fillna(0))
    feature_exprs = standardisation_exprs(means_df, means_df.columns[1:])
    features_df = select_columns(
        means_df, id="symbol", vector=f"array({', '.join(feature_exprs.values())})"
    )
    scored_df = with_isolation_scores(
        features_df, FOREST_NUM_TREES, FOREST_SAMPLE_SIZE, seed
    )
    scored_df = checkpoint(
        select_columns(
            scored_df, symbol="id", distance=vector_length("vector"), iso_score="-score"
        )
    )
    threshold_df = exact_quantiles(
        scored_df, "iso_score", {"threshold": contamination}, "symbol"
    )
    return select_columns(
        with_totals(scored_df, threshold_df),
        *scored_df.columns,
        is_anomaly="iso_score < threshold",
    )


def compare_detectors(
    z_score_flags_df: DataFrame, forest_scores_df: DataFrame
) -> DataFrame:
    """Report which detectors flag each symbol scored by `detect_isolation_forest_anomalies`."""
    joined_df = forest_scores_df.join(
        aggregate_by_symbol(z_score_flags_df, n="count(*)"), "symbol", "left"
    )
    verdict_cases = {
        "n > 0 AND is_anomaly": "'both'",
        "n > 0": "'zscore_only'",
        "is_anomaly": "'forest_only'",
    }
    return select_columns(
        joined_df,
        "symbol",
        zscore_flags="coalesce(n, 0)",
        forest_flag="is_anomaly",
        verdict=case_when(verdict_cases, otherwise="'neither'"),
    )


def get_most_flagged_histories(market: Market, count: int = 8) -> DataFrame:
    """Return the sales and net profit history of the symbols with the most z-score flags."""
    flag_counts_df = aggregate_by_symbol(
        detect_z_score_anomalies(market), flag_count="count(*)"
    )
    top_symbols_df = top_n_rows(flag_counts_df, [F.desc("flag_count"), "symbol"], count)
    return select_columns(
        market.dated(PROFIT_LOSS).join(F.broadcast(top_symbols_df), "symbol"),
        "symbol",
        "year_label",
        "flag_count",
        "fiscal_year",
        sales="double(sales)",
        net_profit="double(net_profit)",
        sales_flagged=f"coalesce(abs({z_score('sales')}) >= {Z_SCORE_THRESHOLD}, false)",
    )
