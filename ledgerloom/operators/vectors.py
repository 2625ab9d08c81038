"""Helpers for `points`: DataFrames with a unique string `id` and a `vector` of doubles."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.functions.numeric import FLOAT_TOLERANCE
from ledgerloom.functions.sql import with_columns, literal, to_aliased_columns

# Maximum number of entries in the distance matrix for one block of points (8 MB).
_BLOCK_ENTRIES = 1 << 20


def to_matrix(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the vectors to a matrix with one row per point. Requires at least one point."""
    return np.asarray(pc.list_flatten(points["vector"])).reshape(len(points), -1)


def iter_blocks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Split `num_rows` into slices small enough to compare with `num_columns` points at once."""
    block_size = max(1, _BLOCK_ENTRIES // max(1, num_columns))
    return (
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, with shape `(len(left), len(right))`."""
    distances = (-2 * left) @ right.T
    distances += np.square(left).sum(axis=1)[:, None]
    distances += np.square(right).sum(axis=1)
    return np.maximum(distances, 0, out=distances)


def uniform(*keys: str | int) -> str:
    """Return SQL for a pseudo-random number between 0 and 1, derived from a hash of the keys.

    Unlike `rand`, the result is deterministic across repartitioning and task retries.
    """
    return f"((shiftrightunsigned(xxhash64({', '.join(map(str, keys))}), 12) + 0.5D) / pow(2, 52))"


def sampling_rate(sample_size: int, total_rows: int) -> float:
    """Return a rate that almost certainly samples at least `sample_size` of `total_rows` rows."""
    return (2 * sample_size + 64) / max(total_rows, 1)


def sample_points(
    points: DataFrame, sample_size: int, total_rows: int, seed: int = 0
) -> pa.Table:
    """Collect a uniform sample of at most `sample_size` points for fitting a small model."""
    randomised_df = with_columns(points, _draw=uniform("id", seed))
    candidates_df = randomised_df.filter(
        f"_draw < {literal(sampling_rate(sample_size, total_rows))}"
    )
    return (
        candidates_df.orderBy("_draw", "id").limit(sample_size).drop("_draw").toArrow()
    )


def standardisation_exprs(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return z-score SQL per column, using the population stddev. Constant columns map to 0."""
    stats_exprs = {
        name: f"struct(avg({name}), stddev_pop({name}), max(abs({name})))"
        for name in columns
    }
    exprs = {}
    for name, (mean, stddev, max_abs) in (
        df.agg(*to_aliased_columns(**stats_exprs)).first().asDict().items()
    ):
        has_variance = stddev is not None and stddev > FLOAT_TOLERANCE * max_abs
        exprs[name] = (
            f"({name} - ({literal(mean)})) / {literal(stddev)}"
            if has_variance
            else "0D"
        )
    return exprs


def vector_length(vector: str) -> str:
    """Return SQL for the Euclidean (L2) norm of an array."""
    return f"sqrt(aggregate({vector}, 0D, (total, x) -> total + x * x))"


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Deduplicate by vector, keeping the smallest `id` and the occurrence count as `weight`."""
    return points.groupBy("vector").agg(
        *to_aliased_columns(id="min(id)", weight="count(*)")
    )


def sum_over_batches(
    points: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply `batch_fn` to each Arrow batch and sum the results, small matrices of `shape`."""
    value_columns = [f"c{index}" for index in range(shape[1])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, batches), np.zeros(shape))
        nonzero_rows = np.flatnonzero(partial_sum.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *partial_sum[nonzero_rows].T], ["row", *value_columns]
        )

    schema = ", ".join(["row bigint", *(f"{name} double" for name in value_columns)])
    sums = (
        points.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .sum(*value_columns)
        .toArrow()
    )
    totals = np.zeros(shape)
    totals[np.asarray(sums["row"])] = np.column_stack(sums.columns[1:])
    return totals
