"""Entry points that score companies and explain their scores."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import DEFAULT_RUN_DATE
from ledgerloom.scoring import dimensions, health, insights
from ledgerloom.scoring.dimensions import RUN_KEY, ScoringRun, with_dimension_score
from ledgerloom.sources.store import Store
from ledgerloom.warehouse.market import open_market


def profitability_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest net margin, operating margin and interest coverage."""
    metrics_df = dimensions.compute_profit_metrics(open_market(spark, data_dir))
    return with_dimension_score(
        metrics_df, "profitability", "net_margin", "operating_margin", "coverage"
    )


def growth_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score three-year sales and profit growth, falling back on mean yearly sales growth."""
    market = open_market(spark, data_dir)
    metrics_df = dimensions.with_growth(
        dimensions.compute_profit_metrics(market), market
    )
    return with_dimension_score(metrics_df, "growth", "basis")


def leverage_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each company's leverage; lower debt scores higher."""
    metrics_df = dimensions.compute_balance_metrics(open_market(spark, data_dir))
    return with_dimension_score(
        metrics_df, "leverage", "debt_to_equity", "equity_ratio"
    )


def cashflow_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score operating cash flow, free cash flow and cash conversion."""
    market = open_market(spark, data_dir)
    cash_df = dimensions.compute_cash_metrics(market)
    profit_df = dimensions.compute_profit_metrics(market)
    metrics_df = dimensions.with_cash_conversion(
        cash_df.join(profit_df, RUN_KEY, "left")
    )
    return with_dimension_score(
        metrics_df, "cashflow", "operating_cash", "free_cash", "conversion"
    )


def dividend_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how often each company has paid a dividend, and its latest payout."""
    metrics_df = dimensions.compute_profit_metrics(open_market(spark, data_dir))
    return with_dimension_score(metrics_df, "dividend", "paying_periods", "payout")


def trend_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recent sales and profit slopes by their percentile among all companies."""
    metrics_df = dimensions.compute_profit_metrics(
        open_market(spark, data_dir), slopes=True
    )
    slopes_df = metrics_df.select(*RUN_KEY, "sales_slope", "profit_slope").dropna()
    ranked_df = dimensions.with_trend_percentile(slopes_df)
    return with_dimension_score(ranked_df, "trend", "sales_slope", "profit_slope")


def health_scores(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Score and label every company, add the run to the score history and export it."""
    store = Store(spark, store_dir)
    scores = health.score_and_store_runs(
        store, open_market(spark, data_dir), [ScoringRun(run_date)]
    )
    health.publish_scores(store, scores)
    return scores


def score_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    fiscal_years: Iterable[int] = dimensions.BACKFILL_YEARS,
) -> DataFrame:
    """Backfill a run for each fiscal year end, and list each company's runs newest first."""
    runs = dimensions.year_end_runs(fiscal_years)
    history = health.score_and_store_runs(
        Store(spark, store_dir), open_market(spark, data_dir), runs
    )
    return health.get_recent_runs(
        history.select(*RUN_KEY, "overall_score", "health_label"), len(runs)
    )


def score_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much overall scores change when one dimension's weight is increased."""
    return health.weight_sensitivity(
        health.get_current_scores(open_market(spark, data_dir))
    )


def score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break every health score into weighted contributions, each with a verdict."""
    return health.compute_contributions(
        health.get_current_scores(open_market(spark, data_dir))
    )


def score_insights(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Derive pros and cons from the dimension scores and overwrite the generated remarks."""
    insights_df = insights.insights_from_scores(
        health.get_current_scores(open_market(spark, data_dir))
    )
    insights.store_insights(Store(spark, store_dir), insights_df)
    return insights_df


def fundamental_pros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's strengths by applying `PRO_RULES` to statement and vendor metrics."""
    metrics_df = insights.compute_fundamentals(open_market(spark, data_dir))
    return insights.apply_rules(metrics_df, insights.PRO_RULES)


def fundamental_cons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's weaknesses by applying `CON_RULES` to statement and vendor metrics."""
    metrics_df = insights.compute_fundamentals(open_market(spark, data_dir))
    return insights.apply_rules(metrics_df, insights.CON_RULES).drop("figure")
