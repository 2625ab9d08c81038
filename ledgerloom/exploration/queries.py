"""Entry points for exploratory analysis. Unlisted symbols are included unless stated otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.exploration import distributions, histories, report, snapshot
from ledgerloom.exploration.snapshot import get_latest_values
from ledgerloom.operators.frames import count_by_value
from ledgerloom.operators.histogram import equal_width_histogram
from ledgerloom.schemas import BALANCE_SHEET, PROFIT_LOSS
from ledgerloom.session import checkpoint
from ledgerloom.sources.store import Store
from ledgerloom.warehouse.market import open_market

_PROFIT_AND_BALANCE = (PROFIT_LOSS, BALANCE_SHEET)


def exploration_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish all twenty sections of the exploratory report as one long-format table."""
    table = Store(spark, store_dir).table(report.REPORT)
    table.replace(report.build_report(open_market(spark, data_dir)))
    return table.read()


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest non-null value of each key metric across the three statements."""
    return snapshot.select_key_metrics(get_latest_values(open_market(spark, data_dir)))


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for eleven key metrics."""
    return distributions.describe_metrics(
        get_latest_values(open_market(spark, data_dir))
    )


def revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count symbols in thirty equal-width bins of latest sales."""
    sales_df = get_latest_values(open_market(spark, data_dir), [PROFIT_LOSS]).select(
        "sales"
    )
    histogram_df = equal_width_histogram(
        checkpoint(sales_df), "sales", report.REVENUE_BINS
    )
    return histogram_df.withColumnRenamed("n", "companies")


def metric_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten symbols by sales, profit, margin and return on equity."""
    market = open_market(spark, data_dir)
    return snapshot.extremes(get_latest_values(market, [PROFIT_LOSS]), market.companies)


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between nine key metrics, dropping nulls pairwise."""
    market = open_market(spark, data_dir)
    latest_df = get_latest_values(market, _PROFIT_AND_BALANCE)
    return distributions.compute_metric_correlations(latest_df, market.companies)


def sector_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median margins, sales and debt ratio of listed companies per sector."""
    market = open_market(spark, data_dir)
    return snapshot.compute_sector_medians(
        get_latest_values(market, _PROFIT_AND_BALANCE), market.sectors
    )


def sector_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and counts of listed companies per sector over the full history."""
    return distributions.estimate_sector_quantiles(open_market(spark, data_dir))


def data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of fiscal years and the null rates of each symbol's profit and loss data."""
    return histories.completeness(open_market(spark, data_dir).dated(PROFIT_LOSS))


def sales_growth_normality(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Test whether yearly sales growth is normally distributed, and publish its histogram."""
    growth_df = distributions.compute_filtered_sales_growth(
        open_market(spark, data_dir).dated(PROFIT_LOSS)
    )
    ranked_df = distributions.rank_growth_ascending(growth_df)
    histogram_df = equal_width_histogram(ranked_df, "growth_pct", report.GROWTH_BINS)
    Store(spark, store_dir).publish("sales_growth_histogram", histogram_df, "csv")
    return distributions.run_normality_test(ranked_df, "growth_pct")


def sales_growth_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for yearly sales growth."""
    growth_df = distributions.compute_filtered_sales_growth(
        open_market(spark, data_dir).dated(PROFIT_LOSS)
    )
    return distributions.compute_qq_points(
        distributions.rank_growth_ascending(growth_df), "growth_pct"
    )


def iqr_outliers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List and count the debt ratios, margins and growth rates outside their 1.5 IQR fences."""
    market = open_market(spark, data_dir)
    growth_df = distributions.compute_filtered_sales_growth(market.dated(PROFIT_LOSS))
    outliers_df = distributions.find_iqr_outliers(
        get_latest_values(market, _PROFIT_AND_BALANCE), growth_df
    )
    Store(spark, store_dir).report(
        "iqr_outliers", per_metric=count_by_value(outliers_df, "metric")
    )
    return outliers_df


def company_year_pivots(
    spark: SparkSession, data_dir: str, years: Sequence[int] = histories.PIVOT_YEARS
) -> DataFrame:
    """Pivot sales growth, IT margins and bank earnings per share by company and fiscal year."""
    market = open_market(spark, data_dir)
    return histories.pivot_by_fiscal_year(
        market.dated(PROFIT_LOSS), market.sectors, years
    )


def cagr_period_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each symbol's vendor-reported sales growth into 10Y, 5Y, 3Y and TTM columns."""
    return histories.pivot_sales_growth_by_period(open_market(spark, data_dir).analysis)


def margin_leverage_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify symbols into four quadrants by operating margin and leverage."""
    market = open_market(spark, data_dir)
    return snapshot.quadrants(
        get_latest_values(market, _PROFIT_AND_BALANCE), market.sectors
    )


def interest_coverage_risk(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank symbols by interest coverage, classify their risk, and report how many are below 2."""
    latest_df = get_latest_values(open_market(spark, data_dir), _PROFIT_AND_BALANCE)
    ranked_df = snapshot.classify_interest_coverage_risk(latest_df)
    Store(spark, store_dir).report(
        "interest_coverage", below_two=ranked_df.filter("below_two").count()
    )
    return ranked_df
