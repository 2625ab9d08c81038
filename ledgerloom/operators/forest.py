"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import with_columns, literal
from ledgerloom.operators.vectors import iter_blocks, to_matrix, sampling_rate, uniform
from ledgerloom.schemas import to_ddl
from ledgerloom.session import task_count

_TREE_SCHEMA = "tree bigint, axis array<bigint>, cut array<double>, path array<double>"


def expected_depth(num_points: int) -> float:
    """Return the average path length of a search in a random binary tree of `num_points` points."""
    if num_points <= 2:
        return max(num_points - 1.0, 0.0)
    return (
        2 * (math.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )


def _build_tree(
    sample: np.ndarray, max_depth: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Build an isolation tree as arrays in which node n has children 2n and 2n + 1.

    An unsplit node keeps an infinite threshold (`cut`), so its points follow left children down to
    the last level, where `path` stores their path length.
    """
    features = np.zeros(1 << max_depth, dtype=np.int64)
    thresholds = np.full(1 << max_depth, np.inf)
    path_lengths = np.zeros(1 << max_depth)
    stack = [(1, 0, sample)]
    while stack:
        node, depth, points = stack.pop()
        low, high = points.min(axis=0), points.max(axis=0)
        splittable = np.flatnonzero(high - low > 1e-9)
        if depth == max_depth or not len(splittable):
            path_lengths[(node << (max_depth - depth)) - (1 << max_depth)] = (
                depth + expected_depth(len(points))
            )
            continue
        features[node] = feature = splittable[rng.integers(len(splittable))]
        thresholds[node] = rng.uniform(
            low[feature], np.nextafter(high[feature], -np.inf)
        )
        is_right = points[:, feature] > thresholds[node]
        stack += [
            (2 * node, depth + 1, points[~is_right]),
            (2 * node + 1, depth + 1, points[is_right]),
        ]
    return {"axis": features, "cut": thresholds, "path": path_lengths}


def with_isolation_scores(
    points_df: DataFrame, num_trees: int, sample_size: int, seed: int
) -> DataFrame:
    """Add an anomaly `score` from 0 to 1 to each point; values well above 0.5 indicate outliers.

    Each tree is fitted on an executor from its own sample. The forest, a few kilobytes per tree, is
    then collected and shipped to the scoring tasks. `points_df` is scanned three times.
    """
    num_points = points_df.count()
    subsample_size = min(sample_size, num_points)
    if subsample_size < 2:
        return with_columns(points_df, score="0.5D")
    max_depth = math.ceil(math.log2(subsample_size))

    def fit_tree(candidates: pa.Table) -> pa.Table:
        tree_id = candidates["tree"][0].as_py()
        sample = to_matrix(candidates.sort_by("draw")[:subsample_size])
        arrays = _build_tree(sample, max_depth, np.random.default_rng((seed, tree_id)))
        return pa.table(
            {"tree": [tree_id]} | {name: [array] for name, array in arrays.items()}
        )

    # Pre-sample a uniform pool to avoid replicating every point for every tree.
    pool_fraction = min(sampling_rate(num_trees * subsample_size, num_points), 1.0)
    pool_df = points_df.filter(f"{uniform('id', seed)} < {literal(pool_fraction)}")
    candidates_df = pool_df.selectExpr(
        "id", "vector", f"explode(sequence(1, {num_trees})) AS tree"
    )
    forest = (
        with_columns(candidates_df, draw=uniform("id", "tree", seed))
        .filter(
            f"draw < {literal(sampling_rate(subsample_size, num_points) / pool_fraction)}"
        )
        .repartition(min(num_trees, task_count(points_df.sparkSession)), "tree")
        .groupBy("tree")
        .applyInArrow(fit_tree, _TREE_SCHEMA)
        .toArrow()
        .sort_by("tree")
    )
    features, thresholds, path_lengths = (
        np.array(forest[name].to_pylist()) for name in ("axis", "cut", "path")
    )

    def compute_path_lengths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tree_idx = np.arange(len(path_lengths))
        for batch in batches:
            for block in iter_blocks(len(batch), len(tree_idx)):
                vectors = to_matrix(batch[block])
                nodes = np.ones((len(vectors), len(tree_idx)), dtype=int)
                for _ in range(max_depth):
                    values = np.take_along_axis(
                        vectors, features[tree_idx, nodes], axis=1
                    )
                    nodes = 2 * nodes + (values > thresholds[tree_idx, nodes])
                mean_path_length = path_lengths[
                    tree_idx, nodes - (1 << max_depth)
                ].mean(axis=1)
                yield batch[block].append_column("_path", pa.array(mean_path_length))

    paths_df = points_df.mapInArrow(
        compute_path_lengths, to_ddl(dict(points_df.dtypes) | {"_path": "double"})
    )
    return with_columns(
        paths_df, score=f"pow(2, -_path / {literal(expected_depth(subsample_size))})"
    ).drop("_path")
