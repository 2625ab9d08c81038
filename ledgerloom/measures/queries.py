"""Entry points for the standard measure reports and for ad hoc measure queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerloom.measures.definitions import MEASURES
from ledgerloom.measures.evaluation import HAS_FISCAL_YEAR, evaluate_measures
from ledgerloom.warehouse.market import open_market


def measure_library(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = ("sector", "fiscal_year"),
    companies: Column | str = "true",
    periods: Column | str = HAS_FISCAL_YEAR,
) -> DataFrame:
    """Evaluate business measures, by default all 28 per sector and year, with market totals."""
    rollup_column = "sector" if "sector" in by else None
    return evaluate_measures(
        open_market(spark, data_dir), measures, by, companies, periods, rollup_column
    )


def sector_year_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit, margins and year-on-year growth per sector and fiscal year."""
    measures = (
        "total_revenue",
        "total_net_profit",
        "avg_opm",
        "avg_payout",
        "net_margin_pct",
        "expense_ratio_pct",
        "interest_coverage",
        "revenue_yoy_pct",
        "profit_yoy_pct",
    )
    return measure_library(spark, data_dir, measures)


def sector_balance_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debt, equity and cash measures per sector and fiscal year from all three statements."""
    measures = (
        "total_borrowings",
        "avg_debt_to_equity",
        "equity_ratio",
        "free_cash_flow",
        "cash_conversion",
        "positive_fcf_rows",
    )
    return measure_library(spark, data_dir, measures)


def sector_growth_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean compound sales growth and return on equity per sector."""
    growth_measures = ("sales_cagr_3y", "sales_cagr_5y", "sales_cagr_10y")
    measures = ("companies", "avg_roe", *growth_measures, "roe_last_year")
    return measure_library(spark, data_dir, measures, by=["sector"])


def company_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debt status, cash flow measures and dividend consistency per listed company."""
    debt_measures = ("latest_debt_to_equity", "debt_flag")
    cash_measures = ("positive_fcf_rows", "cash_conversion")
    measures = (
        "companies",
        *debt_measures,
        *cash_measures,
        "avg_payout",
        "consistent_payer",
    )
    df = measure_library(spark, data_dir, measures, by=["symbol"]).drop("companies")
    return df.withColumnRenamed("positive_fcf_rows", "positive_fcf_periods")
