"""Test the damped-trend forecast against an exhaustive grid search and on held-out years."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.growth import forecast, queries
from ledgerloom.operators.frames import create_local_df
from ledgerloom.operators.smoothing import (
    DAMPING_RANGE,
    damped_trend_forecast,
    fit_and_forecast,
)
from tests.comparison import assert_same_rows, published
from tests.deliveries import history


def generate_growing_series(count: int, length: int) -> np.ndarray:
    rng = np.random.default_rng(4)
    increments = rng.uniform(2, 12, (count, 1)) + rng.normal(0, 2, (count, length))
    return 100 + increments.cumsum(axis=1)


def exhaustive_forecast(series: np.ndarray) -> float:
    """Forecast one step ahead by a fine grid search over Holt's textbook damped-trend equations.

    The initial level and trend are estimated by least squares.
    """
    grid = np.linspace(0, 1, 21)
    alpha, beta_ratio, phi = np.array(
        list(product(grid, grid, np.linspace(*DAMPING_RANGE, 79)))
    ).T

    def predict(level: float, trend: float) -> np.ndarray:
        predictions = [level + phi * trend]
        for value in series:
            level, prev_level = alpha * value + (1 - alpha) * predictions[-1], level
            trend = (
                alpha * beta_ratio * (level - prev_level)
                + (1 - alpha * beta_ratio) * phi * trend
            )
            predictions.append(level + phi * trend)
        return np.transpose(predictions)

    baseline = predict(0, 0)
    design_matrix = np.stack(
        [predict(1, 0) - baseline, predict(0, 1) - baseline], axis=2
    )
    initial_state = (
        np.linalg.pinv(design_matrix[:, :-1]) @ (series - baseline[:, :-1])[:, :, None]
    )
    fitted = baseline + (design_matrix @ initial_state)[:, :, 0]
    best_fit = fitted[np.square(series - fitted[:, :-1]).sum(axis=1).argmin()]
    return best_fit[-1] + (series - best_fit[:-1]).mean()


def test_forecast_matches_exhaustive_search():
    series = generate_growing_series(12, 12)
    expected = list(map(exhaustive_forecast, series))
    assert fit_and_forecast(series) == pytest.approx(expected, rel=0.002)


def test_fit_finds_global_minimum_with_two_local_minima():
    series = np.array(
        [186, 203, 217, 218, 238, 266, 297, 356, 362, 425, 407, 461, 545, 625.0]
    )
    assert fit_and_forecast(series[None]) == pytest.approx(
        [exhaustive_forecast(series)], rel=0.002
    )


def test_forecast_outperforms_naive_baseline_on_held_out_years():
    series = generate_growing_series(300, 13)
    errors = np.abs(fit_and_forecast(series[:, :-1]) - series[:, -1])
    assert errors.mean() < 0.4 * np.abs(series[:, -2] - series[:, -1]).mean()


def test_non_finite_fit_returns_null_without_affecting_other_series(spark):
    rows = [([1.0, float("inf"), 2.0, 3.0],), ([5.0] * 4,), ([],)]
    series = create_local_df(spark, rows, {"series": "array<double>"}).coalesce(1)
    assert series.select(damped_trend_forecast("series")).collect() == [
        (None,),
        (5,),
        (None,),
    ]


def test_forecasts_simple_trends_and_exports_largest_companies(spark, deliver, store):
    sales_by_symbol = {
        "FLAT": [70] * 6,
        "LINE": [10, 20, None, 30, 40, 50, None],
        "SHORT": [900, 950, 999],
        **{f"T{n:02d}": [5, 6, 7, 8] for n in range(20)},
    }
    rows = []
    for symbol, sales in sales_by_symbol.items():
        rows += history(symbol, len(rows), sales=sales)
    result_df = queries.revenue_forecast(
        spark, deliver(profitandloss=rows), store.root.path
    )
    forecasts = {row.symbol: row for row in result_df.collect()}

    assert "SHORT" not in forecasts
    assert forecasts["FLAT"][1:] == (2024, 70, 2025, True, "damped", 70, 63, 77)
    assert forecasts["LINE"].forecast_year == 2024
    assert forecasts["LINE"].forecast_sales == pytest.approx(60, abs=0.5)
    top_symbols = {"FLAT", "LINE", *(f"T{n:02d}" for n in range(17))}
    assert {symbol for symbol, row in forecasts.items() if row.top20} == top_symbols
    assert set(published(store, "revenue_forecasts").symbol) == top_symbols


def test_failed_fit_falls_back_to_linear_model(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(
        forecast, "damped_trend_forecast", lambda _: F.expr("double(NULL)")
    )
    fallback_df = queries.revenue_forecast(spark, awkward_dir).filter(
        "model = 'linear'"
    )
    expected_df = queries.revenue_forecast_linear(spark, awkward_dir)
    assert_same_rows(fallback_df.drop("model", "top20"), expected_df)
