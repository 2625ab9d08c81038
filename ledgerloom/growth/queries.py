"""Entry points for growth rates, returns, trends and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import DEFAULT_RUN_DATE
from ledgerloom.growth import compound, forecast, refresh, trends
from ledgerloom.operators.frames import conform_to_schema
from ledgerloom.schemas import (
    ANALYSIS,
    COMPANIES,
    PRICE_QUOTES,
    PROFIT_LOSS,
    VENDOR_METRICS,
    columns_of_type,
)
from ledgerloom.session import checkpoint, run_concurrently
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.store import Store
from ledgerloom.warehouse.cleaning import clean_delivery
from ledgerloom.warehouse.load import load_tables
from ledgerloom.warehouse.market import open_market
from ledgerloom.warehouse.model import FACT_ANALYSIS
from ledgerloom.warehouse.prices import load_prices, read_prices


def sales_profit_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales and profit CAGR over ten, five and three years, and TTM."""
    growth_df = compound.compute_statement_cagr(open_market(spark, data_dir))
    return growth_df.select(
        "symbol", "period", "years", "sales_cagr_pct", "profit_cagr_pct"
    )


def roe_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return on equity per period from cumulative profit, falling back to the company master."""
    market = open_market(spark, data_dir)
    roe_df = compound.with_return_on_equity(
        compound.compute_statement_cagr(market), market.companies
    )
    return roe_df.select("symbol", "period", "roe_pct", "basis")


def stock_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock price CAGR over ten, five and three years."""
    return compound.compute_price_cagr(read_prices(spark, data_dir))


def fallback_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate growth rates for companies that have no vendor metrics."""
    return compound.compute_fallback_growth(open_market(spark, data_dir))


def _refresh_and_read_analysis(store: Store, delivery: Delivery) -> DataFrame:
    exports = [COMPANIES, PROFIT_LOSS, ANALYSIS]
    load_tasks = [lambda: load_tables(store, clean_delivery(delivery), exports)]
    if delivery.has(PRICE_QUOTES):
        load_tasks.append(lambda: load_prices(store, delivery.read(PRICE_QUOTES)))
    run_concurrently(store.spark, load_tasks)
    refresh.refresh_analysis(store)
    return store.read(FACT_ANALYSIS)


def growth_analysis_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load statements and prices, then upsert computed metrics over the vendor's."""
    analysis_df = _refresh_and_read_analysis(
        Store(spark, store_dir), Delivery(spark, data_dir)
    )
    return conform_to_schema(
        analysis_df, FACT_ANALYSIS.columns | columns_of_type("double", *VENDOR_METRICS)
    )


def analysis_verification(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh the growth analysis and report ROE spread across periods and stock return coverage."""
    analysis_df = _refresh_and_read_analysis(
        Store(spark, store_dir), Delivery(spark, data_dir)
    )
    return refresh.verify_analysis(analysis_df)


def trend_labels(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Label each company's recent sales and profit trend, and overwrite the stored labels."""
    market = open_market(spark, data_dir)
    return trends.refresh_trend_labels(Store(spark, store_dir), market, run_date)


def revenue_trend_classes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Classify and export every symbol's five-year sales trend, with the R-squared of the fit."""
    dated_df = open_market(spark, data_dir).dated(PROFIT_LOSS)
    trends_df = checkpoint(trends.classify_revenue_trends(dated_df))
    trends.publish_revenue_trends(Store(spark, store_dir), trends_df)
    return trends_df


def revenue_forecast(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Forecast next year's sales with a damped trend, and export the top 20 companies by sales."""
    forecasts_df = forecast.compute_damped_forecasts(
        open_market(spark, data_dir).dated(PROFIT_LOSS)
    )
    Store(spark, store_dir).publish(
        "revenue_forecasts", forecasts_df.filter("top20"), "csv"
    )
    return forecasts_df


def revenue_forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's sales with a linear trend."""
    return forecast.compute_linear_forecasts(
        open_market(spark, data_dir).dated(PROFIT_LOSS)
    )
