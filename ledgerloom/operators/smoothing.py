"""Exponential smoothing with an additive damped trend (Gardner and McKenzie, 1985).

For fixed smoothing parameters, the one-step errors are linear in the initial level and trend, so
those two are solved by least squares and only three parameters need a search. The search is
vectorised across all series of the same length in an Arrow batch.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

DAMPING_RANGE = (0.8, 0.995)

# The search space is a unit cube: level smoothing, trend smoothing as a fraction of it, damping.
_GRID_STEPS = np.array([8, 3, 3])
_GRID = np.array(
    list(product(*(np.linspace(0, 1, steps + 1) for steps in _GRID_STEPS)))
)
_SEARCH_DIRECTIONS = np.vstack([np.zeros(3), np.eye(3), -np.eye(3)]) / _GRID_STEPS
_REFINEMENT_STEPS = 16
_SERIES_PER_BATCH = 256


def _evaluate_params(
    series: np.ndarray, params: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the SSE and bias-corrected forecast per series (rows) and parameter set (columns)."""
    level_gain = params[..., 0]
    trend_gain = level_gain**2 * params[..., 1]
    damping = DAMPING_RANGE[0] + (DAMPING_RANGE[1] - DAMPING_RANGE[0]) * params[..., 2]

    def smooth(values, level, trend) -> tuple[np.ndarray, np.ndarray]:
        errors = []
        for value in values:
            predicted = level + damping * trend
            errors.append(value - predicted)
            level = predicted + level_gain * errors[-1]
            trend = damping * trend + trend_gain * errors[-1]
        errors = np.stack(errors)
        return errors, level + damping * trend + errors.mean(axis=0)

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("t...,t...->...", left, right)

    zero_series = np.zeros(series.shape[1])
    data_errors, data_forecast = smooth(series.T[:, :, None], level=0, trend=0)
    level_errors, level_forecast = smooth(zero_series, level=1, trend=0)
    trend_errors, trend_forecast = smooth(zero_series, level=0, trend=1)

    ll = dot(level_errors, level_errors)
    lt = dot(level_errors, trend_errors)
    tt = dot(trend_errors, trend_errors)
    dl = dot(data_errors, level_errors)
    dt = dot(data_errors, trend_errors)
    initial_level = (dt * lt - dl * tt) / (ll * tt - lt**2)
    initial_trend = (dl * lt - dt * ll) / (ll * tt - lt**2)
    return (
        dot(data_errors, data_errors) + initial_level * dl + initial_trend * dt,
        data_forecast + initial_level * level_forecast + initial_trend * trend_forecast,
    )


def _refine_params(
    series: np.ndarray, best_params: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a pattern search from `best_params` and return the resulting error and forecast.

    The step size is halved whenever no direction reduces the error.
    """
    row_idx = np.arange(len(series))
    step_size = np.full(len(series), 0.5)
    for _ in range(_REFINEMENT_STEPS):
        candidates = np.clip(
            best_params[:, None] + step_size[:, None, None] * _SEARCH_DIRECTIONS, 0, 1
        )
        errors, forecasts = _evaluate_params(series, candidates)
        best_idx = errors.argmin(axis=1)
        best_params = candidates[row_idx, best_idx]
        step_size = np.where(best_idx == 0, step_size / 2, step_size)
    return errors[row_idx, best_idx], forecasts[row_idx, best_idx]


def fit_and_forecast(series: np.ndarray) -> np.ndarray:
    """Fit each row of `series` and return its one-step-ahead forecast.

    The error often has separate local minima at weak and at strong smoothing, so the search is
    started from the best point in each third of the grid.
    """
    offset = series[:, -1]
    scale = np.ptp(series, axis=1)
    series = (series - offset[:, None]) / np.where(scale > 0, scale, 1)[:, None]
    starts = (
        subgrid[_evaluate_params(series, subgrid[None])[0].argmin(axis=1)]
        for subgrid in np.split(_GRID, 3)
    )
    errors, forecasts = zip(*(_refine_params(series, start) for start in starts))
    return offset + scale * np.choose(np.argmin(errors, axis=0), forecasts)


def _forecast_batch(series: pa.Array) -> pa.Array:
    values = series.flatten().to_numpy()
    lengths = series.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    forecasts = np.full(len(lengths), np.nan)
    for length in np.unique(lengths[lengths > 1]):
        same_length_idx = np.flatnonzero(lengths == length)
        for row_idx in np.array_split(
            same_length_idx, math.ceil(len(same_length_idx) / _SERIES_PER_BATCH)
        ):
            with np.errstate(all="ignore"):
                forecasts[row_idx] = fit_and_forecast(
                    values[offsets[row_idx, None] + np.arange(length)]
                )
    return pa.array(forecasts, mask=~np.isfinite(forecasts))


def damped_trend_forecast(series: Column | str) -> Column:
    """Return the one-step-ahead forecast of an array of doubles, or null if no finite fit exists."""
    return F.arrow_udf(_forecast_batch, "double")(series)
