"""Next-year sales forecasts. These are model estimates with fixed-percentage bounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import round_half_up
from ledgerloom.functions.sql import with_columns, select_columns
from ledgerloom.operators.ranking import top_n_rows
from ledgerloom.operators.series import (
    with_time_position,
    latest,
    aggregate_by_symbol,
    slope,
)
from ledgerloom.operators.smoothing import damped_trend_forecast
from ledgerloom.session import checkpoint, task_count

MIN_VALUES = 4
TOP_COMPANY_COUNT = 20
DAMPED_BAND = 0.10
LINEAR_BAND = 0.15

_LAST_OBSERVATION_COLUMNS = (
    "symbol",
    "last_year",
    "last_sales",
    "last_year + 1 AS forecast_year",
)


def build_sales_series(dated_df: DataFrame) -> DataFrame:
    """Build each symbol's time series of non-null sales, one value per period, and its linear forecast."""
    return aggregate_by_symbol(
        with_time_position(dated_df.filter("sales IS NOT NULL")),
        n="count(*)",
        last_year=latest("fiscal_year"),
        last_sales=f"double({latest('sales')})",
        straight=f"{latest('sales')} + {slope('sales')}",
        series="sort_array(collect_list(struct(position, double(sales) AS sales))).sales",
    )


def _forecast_with_bounds(forecast: str, width: float | str) -> dict[str, str]:
    return {
        "forecast_sales": round_half_up(forecast, 2),
        "conf_lo": round_half_up(f"{forecast} * (1 - {width})", 2),
        "conf_hi": round_half_up(f"{forecast} * (1 + {width})", 2),
    }


def compute_linear_forecasts(dated_df: DataFrame) -> DataFrame:
    """Forecast sales as the latest value plus the least-squares slope of the whole series."""
    series_df = build_sales_series(dated_df).filter(f"n >= {MIN_VALUES}")
    return select_columns(
        series_df,
        *_LAST_OBSERVATION_COLUMNS,
        **_forecast_with_bounds("straight", LINEAR_BAND),
    )


def compute_damped_forecasts(dated_df: DataFrame) -> DataFrame:
    """Compute a damped-trend forecast per symbol, falling back to linear if there is no finite fit."""
    series_df = checkpoint(
        build_sales_series(
            dated_df.repartition(task_count(dated_df.sparkSession), "symbol")
        )
    )
    top_companies_df = top_n_rows(
        series_df, [F.desc("last_sales"), "symbol"], TOP_COMPANY_COUNT
    )
    fitted_df = (
        series_df.filter(f"n >= {MIN_VALUES}")
        .join(
            F.broadcast(top_companies_df.select("symbol", "position")), "symbol", "left"
        )
        .withColumn("damped", damped_trend_forecast("series"))
    )
    return select_columns(
        with_columns(
            fitted_df, band=f"if(damped IS NULL, {LINEAR_BAND}, {DAMPED_BAND})"
        ),
        *_LAST_OBSERVATION_COLUMNS,
        top20="position IS NOT NULL",
        model="if(damped IS NULL, 'linear', 'damped')",
        **_forecast_with_bounds("coalesce(damped, straight)", "band"),
    )
