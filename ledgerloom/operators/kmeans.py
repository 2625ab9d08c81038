"""Batched k-means over multiple values of k and restarts, with silhouette-based model selection.

Fitting each restart separately would scan the data hundreds of times. Instead, all restarts are
initialised from one candidate set, sampled from all points as in k-means|| (Bahmani et al., 2012),
and their Lloyd iterations share the same passes over the data until each has converged.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import with_columns
from ledgerloom.operators.vectors import (
    sum_over_batches,
    iter_blocks,
    deduplicate_points,
    to_matrix,
    squared_distances,
    uniform,
)
from ledgerloom.session import checkpoint, task_count

_SEEDING_PASSES = 4
_CANDIDATES_PER_PASS = 192
# A fit has converged when another iteration would reassign at most this fraction of the points.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_STEPS = 300


class Clustering(NamedTuple):
    """A k-means fit. Points are assigned to the nearest of `centres`; `means` are cluster means."""

    centres: np.ndarray
    means: np.ndarray
    inertia: float = np.inf
    silhouette: float = np.nan

    @property
    def k(self) -> int:
        return len(self.centres)


def _find_nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared_norms = np.square(centres).sum(axis=1)
    chunks = (vectors[block] for block in iter_blocks(len(vectors), len(centres)))
    return np.concatenate(
        [(squared_norms - 2 * chunk @ centres.T).argmin(axis=1) for chunk in chunks]
    )


def _membership_matrix(labels: np.ndarray, k: int, weights: np.ndarray) -> np.ndarray:
    """Build a cluster-by-point matrix holding each member's weight and 0 for non-members."""
    return (labels == np.arange(k)[:, None]) * weights


def _compute_moments(
    labels: np.ndarray, count: int, batch: pa.RecordBatch
) -> np.ndarray:
    """Compute the total weight, weighted sum of squares and weighted vector sum per label."""
    vectors = to_matrix(batch)
    weights = np.asarray(batch["weight"], dtype=float)
    terms = (1, np.square(vectors).sum(axis=1), *vectors.T)
    return np.column_stack(
        [np.bincount(labels, weights * term, count) for term in terms]
    )


def _sample_candidates(distinct_df: DataFrame, seed: int) -> np.ndarray:
    """Sample candidate centres in passes, favouring points far from those already sampled."""
    samples: list[np.ndarray] = []

    def add_squared_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidates = np.vstack(samples)
        for batch in batches:
            offsets = (
                to_matrix(batch)
                - candidates[_find_nearest_centres(to_matrix(batch), candidates)]
            )
            yield batch.append_column("gap", pa.array(np.square(offsets).sum(axis=1)))

    initial_df = with_columns(distinct_df, gap="1D")
    for step in range(_SEEDING_PASSES):
        distances_df = (
            distinct_df.mapInArrow(add_squared_distances, initial_df.schema)
            if samples
            else initial_df
        )
        sampling_key = f"-ln({uniform('id', seed, step)}) / (weight * gap)"
        sorted_df = with_columns(
            distances_df.filter("gap > 0"), wait=sampling_key
        ).orderBy("wait", "id")
        if len(sample := sorted_df.limit(_CANDIDATES_PER_PASS).toArrow()):
            samples.append(to_matrix(sample))
    return np.vstack(samples)


def _candidate_weights(distinct_df: DataFrame, candidates: np.ndarray) -> np.ndarray:
    """Count the points nearest to each candidate."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        return _compute_moments(
            _find_nearest_centres(to_matrix(batch), candidates), len(candidates), batch
        )[:, :1]

    return sum_over_batches(distinct_df, aggregate_batch, (len(candidates), 1)).ravel()


def _init_centres(vectors: np.ndarray, weights: np.ndarray, k: int, seed) -> np.ndarray:
    """Seed centres with greedy k-means++ (Arthur and Vassilvitskii, 2007), then run Lloyd steps."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), 1, p=weights / weights.sum())]
    for _ in range(k - 1):
        min_sq_distances = squared_distances(vectors, centres).min(axis=1)
        sampling_weights = weights * min_sq_distances + np.finfo(float).tiny
        trial_centres = vectors[
            rng.choice(len(vectors), 4, p=sampling_weights / sampling_weights.sum())
        ]
        trial_inertias = (
            np.minimum(squared_distances(trial_centres, vectors), min_sq_distances)
            @ weights
        )
        centres = np.vstack([centres, trial_centres[trial_inertias.argmin()]])
    for _ in range(_MAX_STEPS):
        membership = _membership_matrix(
            _find_nearest_centres(vectors, centres), k, weights
        )
        sizes = membership.sum(axis=1, keepdims=True)
        means = np.divide(
            membership @ vectors, sizes, out=centres.copy(), where=sizes > 0
        )
        if np.array_equal(means, centres):
            break
        centres = means
    return centres


def _starts(
    distinct_df: DataFrame, candidates: np.ndarray, k_values: Sequence[int], seed: int
) -> list[Clustering]:
    """Fit one initial clustering per entry of `k_values` to the weighted candidates in parallel."""
    weights = _candidate_weights(distinct_df, candidates)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start_ids = batch["id"].to_pylist()
            flat_centres = [
                _init_centres(candidates, weights, k_values[i], (seed, i)).ravel()
                for i in start_ids
            ]
            yield batch.append_column("centres", pa.array(flat_centres))

    spark = distinct_df.sparkSession
    starts_df = spark.range(
        len(k_values), numPartitions=min(len(k_values), task_count(spark))
    )
    fitted_rows = sorted(
        starts_df.mapInArrow(
            fit_partition, "id bigint, centres array<double>"
        ).collect()
    )
    return [
        Clustering(*[np.reshape(centres, (k_values[i], -1))] * 2)
        for i, centres in fitted_rows
    ]


def _lloyd_step(
    distinct_df: DataFrame, fits: Sequence[Clustering]
) -> list[tuple[Clustering, float]]:
    """Run one Lloyd iteration, returning each updated fit and its fraction of reassigned points."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(batch)
        weights = np.asarray(batch["weight"], dtype=float)
        terms = np.column_stack(
            [np.ones((len(batch), 2)), np.square(vectors).sum(axis=1), vectors]
        )
        totals = []
        for fit in fits:
            labels = _find_nearest_centres(vectors, fit.means)
            terms[:, 1] = labels != _find_nearest_centres(vectors, fit.centres)
            totals.append(_membership_matrix(labels, fit.k, weights) @ terms)
        return np.vstack(totals)

    shape = sum(fit.k for fit in fits), 3 + fits[0].means.shape[1]
    totals = sum_over_batches(
        distinct_df.select("vector", "weight"), aggregate_batch, shape
    )
    results = []
    for fit, stats in zip(fits, np.split(totals, np.cumsum([fit.k for fit in fits]))):
        sizes = stats[:, :1]
        reassigned = stats[:, 1]
        sum_squares = stats[:, 2]
        sums = stats[:, 3:]
        means = np.divide(sums, sizes, out=fit.means.copy(), where=sizes > 0)
        inertia = (
            max(sum_squares.sum() - (sums * means).sum(), 0.0)
            if sizes.all()
            else np.inf
        )
        results.append(
            (
                Clustering(fit.means, means, float(inertia)),
                reassigned.sum() / sizes.sum(),
            )
        )
    return results


def _select_best_per_k(fits: Sequence[Clustering]) -> dict[int, Clustering]:
    """Select the lowest-inertia fit per k, keeping the first if they differ only by rounding."""
    best_by_k = {}
    for fit in fits:
        if fit.k not in best_by_k or fit.inertia < best_by_k[fit.k].inertia * (
            1 - 1e-9
        ):
            best_by_k[fit.k] = fit
    return best_by_k


def _run_until_converged(
    distinct_df: DataFrame, active: list[Clustering]
) -> list[Clustering]:
    converged = []
    for _ in range(_MAX_STEPS):
        unconverged = []
        for fit, (next_fit, reassigned_fraction) in zip(
            active, _lloyd_step(distinct_df, active)
        ):
            has_inertia = np.isfinite(fit.inertia)
            next_has_empty_cluster = np.isinf(next_fit.inertia)
            if has_inertia and (
                reassigned_fraction <= _CONVERGENCE_TOLERANCE or next_has_empty_cluster
            ):
                converged.append(fit)
            elif not next_has_empty_cluster:
                unconverged.append(next_fit)
        if not (active := unconverged):
            return [fit for _, fit in sorted(_select_best_per_k(converged).items())]
    raise RuntimeError(
        f"{len(active)} k-means starts have not settled after {_MAX_STEPS} steps"
    )


def _summarise_clusters(
    distinct_df: DataFrame, candidates: np.ndarray, fits: Sequence[Clustering]
) -> list[np.ndarray]:
    """For each fit, aggregate `_compute_moments` by cluster and nearest candidate."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        vectors, count = to_matrix(batch), len(candidates)
        nearest_candidates = _find_nearest_centres(vectors, candidates)
        labels_per_fit = (
            _find_nearest_centres(vectors, fit.centres) * count + nearest_candidates
            for fit in fits
        )
        return np.vstack(
            [
                _compute_moments(labels, fit.k * count, batch)
                for labels, fit in zip(labels_per_fit, fits)
            ]
        )

    end_offsets = np.cumsum([fit.k for fit in fits])
    width = 2 + candidates.shape[1]
    totals = sum_over_batches(
        distinct_df, aggregate_batch, (end_offsets[-1] * len(candidates), width)
    )
    return np.split(totals.reshape(-1, len(candidates), width), end_offsets[:-1])


def _estimate_distance_sums(vectors: np.ndarray, cluster: np.ndarray) -> np.ndarray:
    """Estimate each vector's total distance to a cluster's points from the cluster's moments.

    The mean squared distance to each summarised group is exact. Its square root slightly
    overestimates the mean distance, so a second-order correction is applied, assuming isotropy.
    """
    cluster = cluster[cluster[:, 0] > 0]
    sizes = cluster[:, 0]
    means = cluster[:, 2:] / cluster[:, :1]
    variances = (cluster[:, 1] / sizes - np.square(means).sum(axis=1)).clip(0)
    mean_sq_distances = squared_distances(vectors, means) + variances
    variance_ratio = variances / mean_sq_distances.clip(np.finfo(float).tiny)
    return (
        np.sqrt(mean_sq_distances)
        * (1 - variance_ratio * (2 - variance_ratio) / (4 * vectors.shape[1]))
        @ sizes
    )


def _point_silhouettes(
    vectors: np.ndarray, fit: Clustering, clusters: np.ndarray
) -> np.ndarray:
    """Estimate the silhouette coefficient of each vector."""
    sizes = clusters[:, :, 0].sum(axis=1)
    labels = _find_nearest_centres(vectors, fit.centres)
    distance_sums = np.column_stack(
        [_estimate_distance_sums(vectors, cluster) for cluster in clusters]
    )
    is_member = labels[:, None] == np.arange(fit.k)
    within = distance_sums[is_member] / np.maximum(sizes[labels] - 1, 1)
    between = np.where(is_member, np.inf, distance_sums / sizes).min(axis=1)
    scores = (between - within) / np.maximum(within, between).clip(np.finfo(float).tiny)
    return np.where(sizes[labels] > 1, scores, 0)


def _mean_silhouettes(
    distinct_df: DataFrame, candidates: np.ndarray, fits: list[Clustering]
) -> np.ndarray:
    """Estimate each fit's mean silhouette by scoring every point against the cluster summaries."""
    summaries = _summarise_clusters(distinct_df, candidates, fits)

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        totals = np.zeros((len(fits), 1))
        for block in iter_blocks(len(batch), len(candidates)):
            vectors, weights = to_matrix(batch[block]), np.asarray(
                batch[block]["weight"]
            )
            totals[:, 0] += [
                _point_silhouettes(vectors, *pair) @ weights
                for pair in zip(fits, summaries)
            ]
        return totals

    return (
        sum_over_batches(distinct_df, aggregate_batch, (len(fits), 1)).ravel()
        / summaries[0][:, :, 0].sum()
    )


def fit_kmeans(
    points: DataFrame, k_values: Sequence[int], starts: int, seed: int
) -> list[Clustering]:
    """Return the best of `starts` k-means runs for each k below the number of distinct points.

    The silhouette uses Euclidean distance and is within about 0.01 of the exact pairwise value.
    """
    spark = points.sparkSession
    distinct_df = checkpoint(deduplicate_points(points))
    distinct_count = distinct_df.count()
    k_values = [k for k in k_values if k < distinct_count for _ in range(starts)]
    if not k_values:
        return []
    distinct_df = checkpoint(
        distinct_df.repartition(task_count(spark, distinct_count), "id")
    )
    candidates = _sample_candidates(distinct_df, seed)
    fits = _run_until_converged(
        distinct_df, _starts(distinct_df, candidates, k_values, seed)
    )
    silhouettes = _mean_silhouettes(distinct_df, candidates, fits).tolist()
    return [fit._replace(silhouette=score) for fit, score in zip(fits, silhouettes)]


def assign_clusters(points: DataFrame, fit: Clustering) -> DataFrame:
    """Return each point's `cluster` and its `distance` from that cluster's mean."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = _find_nearest_centres(to_matrix(batch), fit.centres).astype(
                np.int32
            )
            distances = np.linalg.norm(to_matrix(batch) - fit.means[labels], axis=1)
            yield pa.record_batch(
                {"id": batch["id"], "cluster": labels, "distance": distances}
            )

    return points.mapInArrow(
        assign_partition, "id string, cluster int, distance double"
    )
