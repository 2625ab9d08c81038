"""Minimum covariance determinant (MCD) estimation for many groups at once, in Spark SQL.

Implements FAST-MCD (Rousseeuw and Van Driessen, 1999). Starting from several initial estimates,
each concentration step (C-step) refits the mean and covariance to the rows closest to the previous
fit, which lowers the determinant. A step is a single aggregation: rows are aggregated into narrow
distance bins, and the bin at the subset boundary is weighted proportionally. No group is ever
sorted or collected into a single task.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import (
    with_columns,
    explode_records,
    literal,
    to_aliased_columns,
)
from ledgerloom.operators.joins import broadcast_or_salted_join
from ledgerloom.session import checkpoint

# A fit has converged when a C-step lowers its log-determinant by less than this.
_TOLERANCE = 0.02
_DISTANCE_BIN = "floor(32 * ln(distance + 0.01D))"
_REWEIGHTING_QUANTILE = 0.975


def chi_squared_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-squared CDF at a positive value using its power series."""
    exponents = (dof / 2 + n for n in range(int(value) + 100))
    return sum(
        math.exp(a * math.log(value / 2) - value / 2 - math.lgamma(a + 1))
        for a in exponents
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert `chi_squared_cdf` by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    while (mid := (low + high) / 2) - low > 1e-10:
        is_below = chi_squared_cdf(mid, dof) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return mid


class RobustCovarianceEstimator:
    """Estimate a robust mean and covariance for each group in `points`.

    `points` must have a `group` column, a `row_hash` for salting, and coordinates `x0`, `x1`, etc.
    It is scanned once per step. The square of each coordinate's resolution is added to its variance,
    so the covariance stays non-singular when most rows in a group have the same value.
    """

    def __init__(self, points: DataFrame, resolutions: Sequence[float]):
        self._points = points
        self._resolutions = resolutions
        self._axes = range(len(resolutions))
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self._terms = {f"m{i}": f"x{i}" for i in self._axes}
        self._terms |= {f"c{i}_{j}": f"x{i} * x{j}" for i, j in self._pairs}

    def estimate(self, support_fraction: float, random_starts: int) -> DataFrame:
        """Return each group's reweighted MCD fit, based on `support_fraction` of its rows."""
        fits = checkpoint(self._starts(random_starts))
        while num_unconverged := fits.filter("moving").count():
            updated_fits = self._concentrated(
                fits.filter("moving"), num_unconverged, support_fraction
            )
            fits = checkpoint(
                fits.filter("NOT moving").unionByName(updated_fits).hint("rebalance")
            )
        best_fits = fits.groupBy("group").agg(
            *to_aliased_columns(best="min_by(struct(*), struct(log_det, start))")
        )
        best_fits = checkpoint(best_fits.select("best.*"))
        threshold = chi_squared_quantile(_REWEIGHTING_QUANTILE, len(self._axes))
        inliers = self.distances(self._points, best_fits, best_fits.count()).filter(
            f"distance <= {threshold}"
        )
        moments = inliers.groupBy("group").agg(*self._averages())
        return checkpoint(self._factored(self._centred(moments, _REWEIGHTING_QUANTILE)))

    def distances(
        self, points: DataFrame, fits: DataFrame, count: int, how="inner"
    ) -> DataFrame:
        """Add each point's squared Mahalanobis `distance` to its group's fits (`count` in total)."""
        num_cells = count * len(self._axes)
        df = broadcast_or_salted_join(
            points, fits, num_cells, "group", spread_by="row_hash", how=how
        )
        for j in self._axes:
            regression_terms = "".join(
                f" - c{i}_{j} / c{i}_{i} * r{i}" for i in range(j)
            )
            df = with_columns(df, **{f"r{j}": f"x{j} - m{j}{regression_terms}"})
        return with_columns(
            df, distance=" + ".join(f"r{j} * r{j} / c{j}_{j}" for j in self._axes)
        )

    def _averages(self) -> list:
        return to_aliased_columns(
            **{name: f"avg({term})" for name, term in self._terms.items()}
        )

    def _centred(self, moments: DataFrame, support_fraction: float) -> DataFrame:
        """Convert raw moments to covariances, with a consistency correction for the trimmed tails."""
        dof, consistency_factor = len(self._axes), 1.0
        if support_fraction < 1:
            consistency_factor = support_fraction / chi_squared_cdf(
                chi_squared_quantile(support_fraction, dof), dof + 2
            )
        covariances = {
            f"c{i}_{j}": f"(c{i}_{j} - m{i} * m{j}) * {literal(consistency_factor)} + {self._floor(i, j)}"
            for i, j in self._pairs
        }
        return with_columns(moments, **covariances)

    def _floor(self, i: int, j: int) -> str:
        return literal(float(self._resolutions[i]) ** 2 * (i == j))

    def _factored(self, fits: DataFrame) -> DataFrame:
        """Apply Gaussian elimination, making each covariance conditional on all earlier coordinates."""
        for k in self._axes[:-1]:
            schur_complement = {
                f"c{i}_{j}": f"c{i}_{j} - c{k}_{i} * c{k}_{j} / c{k}_{k}"
                for i, j in self._pairs
                if i > k
            }
            fits = with_columns(fits, **schur_complement)
        return with_columns(
            fits, log_det=" + ".join(f"ln(c{i}_{i})" for i in self._axes)
        )

    def _starts(self, random_starts: int) -> DataFrame:
        """Build initial fits: one to the full group, plus narrow ones centered on hash-sampled rows."""
        point_expr = f"struct({', '.join(f'x{i}' for i in self._axes)})"
        seeds = range(1, random_starts + 1)
        sample_exprs = {
            f"pick{seed}": f"min_by({point_expr}, xxhash64(row_hash, {seed}))"
            for seed in seeds
        }
        group_stats = self._points.groupBy("group").agg(
            *self._averages(), *to_aliased_columns(**sample_exprs)
        )
        starts = [{"start": "0"} | {name: name for name in self._terms}]
        for seed in seeds:
            initial_mean = {f"m{i}": f"pick{seed}.x{i}" for i in self._axes}
            initial_covariance = {
                f"c{i}_{j}": self._floor(i, j) for i, j in self._pairs
            }
            starts.append({"start": str(seed)} | initial_mean | initial_covariance)
        fits = self._factored(
            self._centred(group_stats, 1).selectExpr("group", explode_records(starts))
        )
        return with_columns(fits, log_det="double('inf')", moving="true")

    def _concentrated(
        self, fits: DataFrame, count: int, support_fraction: float
    ) -> DataFrame:
        """Run one C-step on `fits`, which has `count` rows."""
        fit_keys = ["group", "start", "previous"]
        distances_df = with_columns(
            self.distances(self._points, fits, count), previous="log_det"
        )
        bins = distances_df.groupBy(*fit_keys, *to_aliased_columns(bin=_DISTANCE_BIN))
        bins = bins.agg(*to_aliased_columns(size="count(*)"), *self._averages())
        window_prefix = f"OVER (PARTITION BY {', '.join(fit_keys)}"
        remaining_expr = f"{literal(float(support_fraction))} * sum(size) {window_prefix}) - sum(size) {window_prefix} ORDER BY bin)"
        subset = with_columns(
            bins, weight=f"least(size, greatest({remaining_expr} + size, 0))"
        ).groupBy(fit_keys)
        moments = {name: f"sum(weight * {name}) / sum(weight)" for name in self._terms}
        fits = self._factored(
            self._centred(subset.agg(*to_aliased_columns(**moments)), support_fraction)
        )
        return with_columns(fits, moving=f"log_det < previous - {_TOLERANCE}").drop(
            "previous"
        )
