"""Brute-force O(n^2) reference implementations of the vector operators, and test data helpers."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.frames import create_local_df


def ids(count: int) -> list[str]:
    return [f"p{n:05d}" for n in range(count)]


def create_points_df(spark: SparkSession, vectors: np.ndarray) -> DataFrame:
    rows = list(zip(ids(len(vectors)), np.asarray(vectors, dtype=float).tolist()))
    return create_local_df(spark, rows, {"id": "string", "vector": "array<double>"})


def distances(vectors: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(vectors - vector, axis=1) for vector in vectors])


def neighbours(vectors: np.ndarray, count: int) -> list[dict]:
    point_ids = ids(len(vectors))
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit_vectors = vectors / np.where(norms > 0, norms, 1)
    rows = []
    for i, similarities in enumerate(unit_vectors @ unit_vectors.T):
        ranked = np.argsort(-similarities.round(9), kind="stable")
        rows += [
            {
                "id": point_ids[i],
                "position": rank,
                "neighbour": point_ids[j],
                "similarity": similarities[j],
            }
            for rank, j in enumerate(ranked[ranked != i][:count], start=1)
        ]
    return rows


def dbscan(
    vectors: np.ndarray, radius: float, min_points: int
) -> list[tuple[str, int]]:
    adjacency = distances(vectors) <= radius + 1e-12
    is_core = adjacency.sum(axis=1) >= min_points
    labels = np.full(len(vectors), -1)
    for start in np.flatnonzero(is_core):
        cluster_id = labels.max() + 1
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            reached = adjacency[frontier].any(axis=0) & (labels < 0)
            labels[reached] = cluster_id
            frontier = np.flatnonzero(reached & is_core)
    roles = np.where(is_core, "core", np.where(labels >= 0, "border", "noise"))
    return list(zip(roles.tolist(), labels.tolist()))


def silhouette(vectors: np.ndarray, labels: np.ndarray) -> float:
    scores = []
    for label, point_distances in zip(labels, distances(vectors)):
        in_cluster = labels == label
        intra_dist = point_distances[in_cluster].sum() / max(in_cluster.sum() - 1, 1)
        inter_dist = min(
            point_distances[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if in_cluster.sum() > 1
            else 0
        )
    return float(np.mean(scores))


def find_lowest_inertia(vectors: np.ndarray, k: int, n_init: int = 60) -> float:
    rng = np.random.default_rng(0)
    min_inertia = np.inf
    for _ in range(n_init):
        centroids = vectors[rng.choice(len(vectors), 1)]
        while len(centroids) < k:
            sq_distances = (
                np.square(vectors[:, None] - centroids).sum(axis=2).min(axis=1)
            )
            centroids = np.vstack(
                [centroids, rng.choice(vectors, p=sq_distances / sq_distances.sum())]
            )
        for _ in range(25):
            sq_distances = np.square(vectors[:, None] - centroids).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [vectors[labels == label].mean(axis=0) for label in set(labels)]
            )
        min_inertia = min(min_inertia, sq_distances.min(axis=1).sum())
    return min_inertia
