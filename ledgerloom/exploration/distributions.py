"""Market-wide metric distributions: summary statistics, correlations, normality and outliers."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.normal import with_normal_quantile
from ledgerloom.functions.numeric import clip, exceeds, round_half_up
from ledgerloom.functions.sql import (
    with_columns,
    explode_records,
    case_when,
    literal,
    to_aliased_columns,
    select_columns,
)
from ledgerloom.operators.frames import create_local_df, unpivot_numeric, union_all
from ledgerloom.operators.ranking import with_row_number, quantile
from ledgerloom.operators.series import with_sales_growth
from ledgerloom.schemas import BALANCE_SHEET, PROFIT_LOSS
from ledgerloom.session import checkpoint
from ledgerloom.warehouse.market import Market

SUMMARY_METRICS = (
    "sales",
    "net_profit",
    "opm_percentage",
    "net_profit_margin_pct",
    "interest_coverage",
    "borrowings",
    "total_assets",
    "debt_to_equity",
    "equity_ratio",
    "operating_activity",
    "free_cash_flow",
)
CORRELATION_METRICS = (
    "sales",
    "net_profit",
    "opm_percentage",
    "net_profit_margin_pct",
    "interest_coverage",
    "debt_to_equity",
    "equity_ratio",
    "roe_percentage",
    "roce_percentage",
)
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

MIN_NORMALITY_VALUES = 8
SIGNIFICANCE_LEVEL = 0.05


def describe_metrics(
    latest_df: DataFrame, metrics: Sequence[str] = SUMMARY_METRICS
) -> DataFrame:
    """Compute counts, mean, standard deviation and an exact five-number summary per metric."""
    latest_df = checkpoint(latest_df.select("symbol", *metrics))
    non_null_df = unpivot_numeric(latest_df, ["symbol"], metrics).filter(
        "value IS NOT NULL"
    )
    ranked_df = with_row_number(
        non_null_df, ["value", "symbol"], ["metric"], few_groups=True
    )
    count_exprs = {
        "n": "count(*)",
        "n_positive": "count_if(value > 0)",
        "n_negative": "count_if(value < 0)",
    }
    stat_exprs = {
        "mean": "avg(value)",
        "std": "stddev_samp(value)",
        "minimum": "min(value)",
        **{
            name: quantile("value", probability)
            for name, probability in QUARTILES.items()
        },
        "maximum": "max(value)",
    }
    summary_df = ranked_df.groupBy("metric").agg(
        *to_aliased_columns(
            **count_exprs,
            **{name: round_half_up(expr, 2) for name, expr in stat_exprs.items()},
        )
    )
    metrics_df = create_local_df(
        latest_df.sparkSession, list(zip(metrics)), {"metric": "string"}
    )
    return metrics_df.join(F.broadcast(summary_df), "metric", "left").fillna(
        0, list(count_exprs)
    )


def correlations(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of metrics, dropping nulls pairwise."""
    pairs = list(combinations_with_replacement(metrics, 2))
    pairs_expr = explode_records(
        {"pair": str(pair_id), "x": f"double({a})", "y": f"double({b})"}
        for pair_id, (a, b) in enumerate(pairs)
    )
    pearson_expr = clip(
        "try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))", -1, 1
    )
    pair_stats_df = (
        df.selectExpr(pairs_expr)
        .dropna()
        .groupBy("pair")
        .agg(
            *to_aliased_columns(
                n="count(*)",
                r=f"if(min(x) < max(x) AND min(y) < max(y), {pearson_expr}, NULL)",
            )
        )
    )
    matrix_cells = sorted(
        {(i, *names) for i, pair in enumerate(pairs) for names in (pair, pair[::-1])}
    )
    schema = {"pair": "int", "metric_a": "string", "metric_b": "string"}
    matrix_df = create_local_df(df.sparkSession, matrix_cells, schema)
    return select_columns(
        matrix_df.join(F.broadcast(pair_stats_df), "pair", "left"),
        "metric_a",
        "metric_b",
        n="coalesce(n, 0)",
        correlation="if(metric_a = metric_b, round(r), r)",
    )


def compute_metric_correlations(
    latest_df: DataFrame, companies_df: DataFrame
) -> DataFrame:
    """Correlate the `CORRELATION_METRICS` across symbols that have profit and loss data."""
    reporting_df = latest_df.filter(f"{PROFIT_LOSS.name}_year IS NOT NULL")
    return correlations(
        reporting_df.join(companies_df, "symbol", "left"), CORRELATION_METRICS
    )


def estimate_sector_quantiles(market: Market) -> DataFrame:
    """Estimate quartiles and company counts per sector over all dated rows with mergeable sketches.

    The rank error is at most 0.1%, and the distinct counts have a standard error below 1%.
    """
    metrics_by_statement = {
        PROFIT_LOSS: ("opm_percentage", "net_profit_margin_pct", "sales"),
        BALANCE_SHEET: ("debt_to_equity",),
    }
    unpivoted_df = union_all(
        unpivot_numeric(
            market.dated(statement).join(market.sectors, "symbol"),
            ["sector", "symbol"],
            metrics,
        )
        for statement, metrics in metrics_by_statement.items()
    )
    percentiles_expr = f"percentile_approx(value, array({', '.join(map(str, QUARTILES.values()))}), 1000)"
    quartile_exprs = {
        name: f"{percentiles_expr}[{index}]" for index, name in enumerate(QUARTILES)
    }
    distinct_count_expr = "hll_sketch_estimate(hll_sketch_agg(symbol, 14))"
    grouped = unpivoted_df.filter("value IS NOT NULL").groupBy("sector", "metric")
    return grouped.agg(
        *to_aliased_columns(
            n="count(*)", **quartile_exprs, companies=distinct_count_expr
        )
    )


def compute_filtered_sales_growth(statement_df: DataFrame) -> DataFrame:
    """Compute period-over-period sales growth, keeping values strictly between -100% and 200%."""
    growth_df = with_sales_growth(statement_df).select(
        "symbol", "year_label", "growth_pct"
    )
    return growth_df.filter("growth_pct > -100 AND growth_pct < 200")


def rank_growth_ascending(growth_df: DataFrame) -> DataFrame:
    """Add the ascending row numbers required by `run_normality_test` and `compute_qq_points`."""
    return with_row_number(growth_df, ["growth_pct", "symbol", "year_label"])


def run_normality_test(ranked_df: DataFrame, value_col: str) -> DataFrame:
    """Run the D'Agostino-Pearson omnibus test on rows ranked by value and return a single row.

    The z-scores for skewness and kurtosis follow D'Agostino, Belanger and D'Agostino (1990).
    """
    is_testable = (
        f"count(*) >= {MIN_NORMALITY_VALUES} AND min({value_col}) < max({value_col})"
    )
    moment_cols = to_aliased_columns(
        n="count(*)",
        median=quantile(value_col, 0.5),
        skewness=f"if({is_testable}, skewness({value_col}), NULL)",
        excess_kurtosis=f"if({is_testable}, kurtosis({value_col}), NULL)",
        m=f"if({is_testable}, double(count(*)), NULL)",
    )
    # Order matters: each expression may reference the column aliases defined above it.
    stats_df = select_columns(
        ranked_df.agg(*moment_cols),
        "*",
        y="skewness * sqrt((m + 1) * (m + 3) / (6 * (m - 2)))",
        beta="3 * (m * m + 27 * m - 70) * (m + 1) * (m + 3)"
        " / ((m - 2) * (m + 5) * (m + 7) * (m + 9))",
        w2="sqrt(2 * (beta - 1)) - 1",
        z_skewness="asinh(y * sqrt((w2 - 1) / 2)) / sqrt(ln(w2) / 2)",
        x="(excess_kurtosis * (m + 1) + 6) / sqrt(24 * m * (m - 2) * (m - 3) / (m + 3) / (m + 5))",
        tilt="6 * (m * m - 5 * m + 2) / (m + 7) / (m + 9)"
        " * sqrt(6 * (m + 3) * (m + 5) / m / (m - 2) / (m - 3))",
        a="6 + 8 / tilt * (2 / tilt + sqrt(1 + 4 / (tilt * tilt)))",
        root="cbrt(try_divide(1 - 2 / a, 1 + x * sqrt(2 / (a - 4))))",
        z_kurtosis="(1 - 2 / (9 * a) - root) / sqrt(2 / (9 * a))",
        k2="z_skewness * z_skewness + z_kurtosis * z_kurtosis",
        p_value="if(exp(-k2 / 2) < 1e-300, 0, exp(-k2 / 2))",
    )
    output_cols = ("n", "median", "skewness", "excess_kurtosis", "k2", "p_value")
    return select_columns(
        stats_df, *output_cols, is_normal=f"p_value >= {SIGNIFICANCE_LEVEL}"
    )


def compute_qq_points(ranked_df: DataFrame, value_col: str) -> DataFrame:
    """Compute normal Q-Q plot points for ranked values, using Filliben's order statistic medians."""
    endpoint_cases = {
        "position = group_size": "pow(0.5, 1 / group_size)",
        "position = 1": "-expm1(ln(0.5) / group_size)",
    }
    probability_expr = case_when(
        endpoint_cases, "(position - 0.3175D) / (group_size + 0.365D)"
    )
    points_df = with_normal_quantile(ranked_df, "normal_quantile", probability_expr)
    return points_df.select("position", value_col, "normal_quantile")


def find_iqr_outliers(latest_df: DataFrame, growth_df: DataFrame) -> DataFrame:
    """Return the debt ratios, margins and growth rates more than 1.5 IQR below Q1 or above Q3."""
    ratios_df = unpivot_numeric(
        latest_df, ["symbol"], ["debt_to_equity", "opm_percentage"]
    ).dropna()
    yearly_growth_df = select_columns(
        growth_df, "symbol", "year_label", metric="'sales_growth'", value="growth_pct"
    )
    combined_df = union_all(
        [with_columns(ratios_df, year_label=literal("latest")), yearly_growth_df]
    )
    ranked_df = with_row_number(
        combined_df, ["value", "symbol", "year_label"], ["metric"], few_groups=True
    )
    q1 = quantile("value", 0.25)
    q3 = quantile("value", 0.75)
    fences_df = ranked_df.groupBy("metric").agg(
        *to_aliased_columns(
            lower_fence=f"{q1} - 1.5 * ({q3} - {q1})",
            upper_fence=f"{q3} + 1.5 * ({q3} - {q1})",
        )
    )
    joined_df = ranked_df.join(F.broadcast(fences_df), "metric")
    return joined_df.filter(
        f"{exceeds('value', 'upper_fence')} OR {exceeds('lower_fence', 'value')}"
    ).selectExpr(
        "metric",
        "symbol",
        "year_label",
        "value AS metric_value",
        "lower_fence",
        "upper_fence",
    )
