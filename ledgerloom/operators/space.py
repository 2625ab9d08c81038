"""Spatial partitioning of vectors into cells, so each point is compared only with nearby points.

A k-d tree fitted to a bounded sample gives cells of roughly equal size even for skewed data. Each
point is indexed in one home cell and replicated as a query to the other cells within its search
radius. The sample affects only load balancing, never results. If the sample cannot support enough
cells, each cell is hash-partitioned into subcells, and its queries are replicated to all of them.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import with_columns
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.vectors import to_matrix, sample_points
from ledgerloom.schemas import to_ddl
from ledgerloom.session import task_count

CELL_SIZE = 4096
_MIN_CELL_SIZE = 64
_MAX_DEPTH = 16
_SAMPLE_PER_CELL = 64
_MAX_SAMPLE = 1 << 20
_SUBCELLS_PER_TASK = 4
_TOLERANCE = 1e-9

# Two parallel arrays: the row index of each routed point, and its destination cell.
CellRoutes = tuple[np.ndarray, np.ndarray]
Kernel = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]
CogroupKernel = Callable[[pa.RecordBatch, pa.RecordBatch], Iterable[pa.RecordBatch]]


class CellTree:
    """A complete k-d tree on the sample's principal axes. Node n has children 2n and 2n + 1."""

    def __init__(self, sample: np.ndarray, depth: int, parts: int = 1):
        self.depth = depth
        self.parts = parts
        self.cells = 1 << depth
        centred = sample - sample.mean(axis=0)
        self._rotation = np.linalg.eigh(centred.T @ centred).eigenvectors
        self._axis = np.zeros(self.cells, dtype=int)
        # Each node's split value, and its bounds along the split axis.
        self._cut, self._low, self._high = np.zeros((3, self.cells))
        unbounded = np.full(sample.shape[1], np.inf)
        self._split(1, sample @ self._rotation, -unbounded, unbounded)

    def _split(
        self, node: int, sample: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> None:
        if node >= self.cells:
            return
        axis = (
            int(np.abs(sample - sample.mean(axis=0)).sum(axis=0).argmax())
            if len(sample)
            else 0
        )
        split_value = (
            np.median(sample[:, axis])
            if len(sample)
            else np.clip(0, low[axis], high[axis])
        )
        self._axis[node], self._cut[node] = axis, split_value
        self._low[node], self._high[node] = low[axis], high[axis]
        axis_mask = np.arange(len(low)) == axis
        is_upper = sample[:, axis] > split_value
        self._split(
            2 * node, sample[~is_upper], low, np.where(axis_mask, split_value, high)
        )
        self._split(
            2 * node + 1, sample[is_upper], np.where(axis_mask, split_value, low), high
        )

    def locate(self, vectors: np.ndarray, detour: int | None = None) -> np.ndarray:
        """Return each vector's cell, or the closest cell across the split at level `detour`."""
        rotated = vectors @ self._rotation
        row_idx = np.arange(len(vectors))
        nodes = np.ones(len(vectors), dtype=int)
        for level in range(self.depth):
            is_upper = rotated[row_idx, self._axis[nodes]] > self._cut[nodes]
            nodes = 2 * nodes + (is_upper != (level == detour))
        return nodes - self.cells

    def reach(
        self,
        vectors: np.ndarray,
        radius: np.ndarray | float,
        node_filter: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
        limit: int | None = None,
    ) -> CellRoutes:
        """Find all cells within `radius` of each vector.

        `node_filter(row_idx, nodes)` returns a mask of the branches to keep. `limit` caps the
        number of branches followed per vector, keeping the closest.
        """
        rotated = vectors @ self._rotation
        row_idx = np.arange(len(vectors))
        nodes = np.ones(len(vectors), dtype=int)
        slack = np.square(radius + _TOLERANCE) + np.zeros(len(vectors))
        for _ in range(self.depth):
            coords = rotated[row_idx, self._axis[nodes]]
            split_values = self._cut[nodes]
            # Crossing a split replaces the squared distance already counted along the same axis.
            axis_offset = coords - np.clip(coords, self._low[nodes], self._high[nodes])
            far_slack = (
                slack + np.square(axis_offset) - np.square(coords - split_values)
            )
            near_child = 2 * nodes + (coords > split_values)
            crosses_split = far_slack >= 0
            row_idx = np.concatenate([row_idx, row_idx[crosses_split]])
            nodes = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            slack = np.concatenate([slack, far_slack[crosses_split]])
            if node_filter:
                keep = node_filter(row_idx, nodes)
                row_idx = row_idx[keep]
                nodes = nodes[keep]
                slack = slack[keep]
            if limit:
                order = np.lexsort((-slack, row_idx))
                keep = order[
                    np.arange(len(order)) - row_idx[order].searchsorted(row_idx[order])
                    < limit
                ]
                row_idx = row_idx[keep]
                nodes = nodes[keep]
                slack = slack[keep]
        return row_idx, nodes - self.cells

    def node_maxima(self, cell_values: np.ndarray) -> np.ndarray:
        """Return the maximum cell value in each node's subtree."""
        levels = [cell_values]
        while len(levels[0]) > 1:
            levels.insert(0, levels[0].reshape(-1, 2).max(axis=1))
        return np.concatenate([levels[0], *levels])


def fit_cell_tree(
    points: DataFrame, point_count: int, cell_size: int = CELL_SIZE
) -> CellTree:
    """Fit a tree to `point_count` distinct points, with a cell per task if there are enough."""
    parallelism = min(task_count(points.sparkSession), point_count / _MIN_CELL_SIZE)
    depth = min(
        math.ceil(math.log2(max(point_count / cell_size, parallelism, 1))), _MAX_DEPTH
    )
    sample_size = min(_SAMPLE_PER_CELL << depth, _MAX_SAMPLE)
    sample = to_matrix(
        sample_points(points.select("id", "vector"), sample_size, point_count)
    )
    return CellTree(sample, depth, parts=math.ceil(point_count / (cell_size << depth)))


def replicate_to_cells(points: pa.RecordBatch, routes: CellRoutes) -> pa.RecordBatch:
    """Replicate each point once per route, adding the destination `cell`."""
    row_idx, cells = routes
    return points.take(row_idx).append_column("cell", pa.array(cells, pa.int64()))


def route_points(points: DataFrame, route_fn: Kernel) -> DataFrame:
    """Apply `route_fn`, which maps each batch of points to `replicate_to_cells` output batches."""
    schema = to_ddl(dict(points.dtypes) | {"cell": "bigint"})
    return points.mapInArrow(
        lambda batches: (out for b in batches for out in route_fn(b)), schema
    )


def with_home_cell(points: DataFrame, tree: CellTree) -> DataFrame:
    """Add the `cell` that contains each point."""
    return route_points(
        points,
        lambda b: [
            replicate_to_cells(b, (np.arange(len(b)), tree.locate(to_matrix(b))))
        ],
    )


def _with_subcell(tree: CellTree, indexed_df: DataFrame) -> DataFrame:
    """Add `_room`, the subcell id derived from each point's cell and a hash of its `id`."""
    return with_columns(
        indexed_df, _room=f"cell * {tree.parts} + pmod(xxhash64(id), {tree.parts})"
    )


def _repartition_by_subcell(tree: CellTree, df: DataFrame) -> DataFrame:
    num_partitions = max(
        task_count(df.sparkSession), tree.cells * tree.parts // _SUBCELLS_PER_TASK
    )
    return df.repartition(num_partitions, "_room")


def apply_per_cell(
    tree: CellTree, indexed_df: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply `kernel` to the points of each cell or subcell, sorted by `id`."""

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernel(pa.concat_batches(list(batches)).sort_by("id"))

    return (
        _repartition_by_subcell(tree, _with_subcell(tree, indexed_df))
        .groupBy("_room")
        .applyInArrow(process_group, schema)
    )


def cogroup_cells(
    tree: CellTree,
    indexed_df: DataFrame,
    queries_df: DataFrame,
    kernel: CogroupKernel,
    schema: str,
) -> DataFrame:
    """Call `kernel(indexed_points, queries)` for each cell or subcell and each of its query batches.

    Only the indexed points, sorted by `id`, are buffered in memory. Queries are streamed, so there
    can be any number of them.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_subcell, buffered = None, []
        for batch in batches:
            subcells = np.asarray(batch["_room"])
            is_query = np.asarray(batch["_visiting"])
            boundaries = [
                0,
                *np.flatnonzero(np.diff(2 * subcells + is_query)) + 1,
                len(batch),
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                if subcells[start] != current_subcell:
                    current_subcell, buffered = subcells[start], []
                if not is_query[start]:
                    buffered.append(batch[start:end])
                elif buffered:
                    yield from kernel(pa.concat_batches(buffered), batch[start:end])

    all_subcells = (
        f"explode(sequence(cell * {tree.parts}, (cell + 1) * {tree.parts} - 1))"
    )
    replicated_df = with_columns(queries_df, _visiting="1", _room=all_subcells)
    combined_df = _repartition_by_subcell(
        tree,
        union_all(
            [
                with_columns(_with_subcell(tree, indexed_df), _visiting="0"),
                replicated_df,
            ]
        ),
    )
    return combined_df.sortWithinPartitions("_room", "_visiting", "id").mapInArrow(
        process_partition, schema
    )
