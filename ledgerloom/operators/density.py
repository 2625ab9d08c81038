"""Exact DBSCAN clustering (Ester et al., 1996) without materialising all neighbour pairs.

In a dense region nearly all pairs of points are neighbours, so each phase searches only for what
is still unresolved:

1. A point with enough neighbours in its own cell is a local core point (`settled`). Connected local
   core points form a local cluster (`fragment`). Every other point is a singleton fragment.
2. The other points, which are sparse, search all cells within the radius. One probe point (`scout`)
   per core fragment searches a few adjacent cells, which links most fragments of a cluster.
3. Any missing edge connects two components and can be found from the smaller one. So a local core
   point searches only cells that contain a larger component, and the largest component is skipped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import with_columns, to_aliased_columns, select_columns
from ledgerloom.operators.components import label_components, connected_components
from ledgerloom.operators.frames import create_empty_df, union_all
from ledgerloom.operators.joins import salted_join
from ledgerloom.operators.ranking import with_row_number
from ledgerloom.operators.space import (
    CELL_SIZE,
    CellTree,
    fit_cell_tree,
    apply_per_cell,
    route_points,
    replicate_to_cells,
    cogroup_cells,
    with_home_cell,
)
from ledgerloom.operators.vectors import (
    iter_blocks,
    deduplicate_points,
    to_matrix,
    squared_distances,
)
from ledgerloom.session import checkpoint

CLUSTER_COLUMNS = {"id": "string", "role": "string", "cluster": "bigint"}
NOISE_CLUSTER = -1


def _within_radius(left: np.ndarray, right: np.ndarray, radius: float) -> np.ndarray:
    return squared_distances(left, right) <= radius**2 * (1 + 1e-10)


def _assign_fragment_representatives(
    cell: pa.RecordBatch, radius: float, min_points: int
) -> Iterator[pa.RecordBatch]:
    """Label points with their fragment's min id and flag each core fragment's densest as `scout`."""
    vectors = to_matrix(cell)
    weights = np.asarray(cell["weight"], dtype=float)
    density = np.concatenate(
        [
            _within_radius(vectors[block], vectors, radius) @ weights
            for block in iter_blocks(*[len(cell)] * 2)
        ]
    )
    is_local_core = density >= min_points
    fragment_idx = np.arange(len(cell))
    is_probe = np.zeros(len(cell), dtype=bool)
    unvisited = np.flatnonzero(is_local_core)
    while len(unvisited):
        members = unvisited[:1]
        unvisited = unvisited[1:]
        num_expanded = 0
        while len(unvisited) and num_expanded < len(members):
            frontier = members[num_expanded:][
                next(iter_blocks(len(members), len(unvisited)))
            ]
            reached = _within_radius(vectors[frontier], vectors[unvisited], radius).any(
                axis=0
            )
            members = np.concatenate([members, unvisited[reached]])
            unvisited = unvisited[~reached]
            num_expanded += len(frontier)
        fragment_idx[members] = members[0]
        is_probe[members[density[members].argmax()]] = True
    columns = {name: cell[name] for name in ("id", "vector", "weight", "cell")}
    yield pa.record_batch(
        columns
        | {
            "fragment": cell["id"].take(fragment_idx),
            "settled": is_local_core,
            "scout": is_probe,
        }
    )


def _find_cell_contacts(
    cell: pa.RecordBatch, visitors: pa.RecordBatch, radius: float
) -> Iterator[pa.RecordBatch]:
    """Yield edges from the query points' fragments (`a`) to the cell's fragments in range (`b`).

    `visitors` holds the query points. `weight` sums the weights of a query's neighbours in `b`.
    """
    cell = cell.sort_by("fragment")
    codes = np.asarray(cell["fragment"].dictionary_encode().indices)
    offsets = np.flatnonzero(np.diff(codes, prepend=-1))
    cell_vectors = to_matrix(cell)
    weights = np.asarray(cell["weight"])
    for block in iter_blocks(len(visitors), len(cell)):
        is_neighbour = _within_radius(to_matrix(visitors[block]), cell_vectors, radius)
        edge_weights = np.add.reduceat(is_neighbour * weights, offsets, axis=1)
        query_idx, fragment_idx = np.nonzero(edge_weights)
        yield pa.record_batch(
            {
                "a": visitors[block]["fragment"].take(query_idx),
                "b": cell["fragment"].take(offsets[fragment_idx]),
                "weight": edge_weights[query_idx, fragment_idx],
            }
        )


def _find_contacts(
    tree: CellTree, points_df: DataFrame, visitors: DataFrame, radius: float
) -> DataFrame:
    points_df = points_df.select("id", "vector", "weight", "fragment", "cell")
    kernel = partial(_find_cell_contacts, radius=radius)
    return cogroup_cells(
        tree, points_df, visitors, kernel, "a string, b string, weight bigint"
    )


def _find_initial_contacts(
    points_df: DataFrame, tree: CellTree, radius: float
) -> DataFrame:
    """Return all edges of points that aren't local core points, plus those the probes find."""

    def route_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_probe = np.asarray(batch["scout"])
        probes = batch.filter(is_probe)
        sparse_points = batch.filter(~is_probe)
        for block in iter_blocks(len(sparse_points), tree.cells):
            yield replicate_to_cells(
                sparse_points[block],
                tree.reach(to_matrix(sparse_points[block]), radius),
            )
        for level in range(tree.depth if len(probes) else 0):
            yield replicate_to_cells(
                probes,
                (np.arange(len(probes)), tree.locate(to_matrix(probes), detour=level)),
            )

    queries_df = points_df.filter("scout OR NOT settled").select(
        "id", "vector", "fragment", "scout"
    )
    return _find_contacts(
        tree, points_df, route_points(queries_df, route_batch), radius
    )


def _with_component(
    nodes_df: DataFrame, column: str, components_df: DataFrame
) -> DataFrame:
    """Add a `component` column to distinct nodes. An isolated node is its own component."""
    labelled_df = nodes_df.join(components_df.toDF(column, "component"), column, "left")
    return checkpoint(
        with_columns(labelled_df, component=f"coalesce(component, {column})")
    )


def _find_missing_edges(
    local_cores_df: DataFrame, components_df: DataFrame, tree: CellTree, radius: float
) -> DataFrame:
    """Return edges between current components whose local core points are within the radius."""
    fragments_df = local_cores_df.groupBy("fragment").agg(
        *to_aliased_columns(n="count(*)")
    )
    fragments_df = _with_component(fragments_df, "fragment", components_df)
    sizes_df = fragments_df.groupBy("component").agg(*to_aliased_columns(size="sum(n)"))
    component_ranks_df = with_row_number(sizes_df, ["size", "component"])
    fragment_ranks_df = salted_join(
        fragments_df, component_ranks_df, "component", spread_by="fragment"
    )
    ranked_df = local_cores_df.join(
        fragment_ranks_df.select("fragment", "component", "position"), "fragment"
    )
    ranked_df = checkpoint(with_columns(ranked_df, fragment="component"))

    cell_max_rank = np.zeros(tree.cells, dtype=int)
    for cell, rank in ranked_df.groupBy("cell").max("position").collect():
        cell_max_rank[cell] = rank
    subtree_max_rank = tree.node_maxima(cell_max_rank)

    def route_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(len(batch), tree.cells):
            query_ranks = np.asarray(batch[block]["position"])
            assignments = tree.reach(
                to_matrix(batch[block]),
                radius,
                lambda rows, nodes: subtree_max_rank[nodes] > query_ranks[rows],
            )
            yield replicate_to_cells(batch[block], assignments)

    queries_df = ranked_df.filter(f"position < {cell_max_rank.max()}")
    routed_df = route_points(
        queries_df.select("id", "vector", "fragment", "position"), route_batch
    )
    return _find_contacts(tree, ranked_df, routed_df, radius).select("a", "b")


def _classify_fragments(
    points_df: DataFrame, tree: CellTree, radius: float, min_points: int
) -> DataFrame:
    """Return the `role` and `cluster` of every non-noise fragment."""
    edges_df = checkpoint(_find_initial_contacts(points_df, tree, radius))
    dense_df = (
        edges_df.groupBy("a")
        .agg(*to_aliased_columns(n="sum(weight)"))
        .filter(f"n >= {min_points}")
    )
    cores_df = checkpoint(
        union_all(
            [
                select_columns(points_df.filter("scout"), a="fragment"),
                dense_df.select("a"),
            ]
        ).distinct()
    )
    edges_to_core_df = edges_df.join(cores_df.toDF("b"), "b", "left_semi").select(
        "a", "b"
    )
    initial_labels_df = label_components(
        edges_to_core_df.join(cores_df, "a", "left_semi")
    )
    missing_edges_df = _find_missing_edges(
        points_df.filter("settled"), initial_labels_df, tree, radius
    )
    components_df = connected_components(
        union_all([initial_labels_df.toDF("a", "b"), missing_edges_df])
    )

    core_labels_df = _with_component(cores_df.toDF("b"), "b", components_df)
    cluster_ids_df = with_row_number(
        core_labels_df.select("component").distinct(), ["component"]
    )
    numbered_df = salted_join(
        core_labels_df, cluster_ids_df, "component", spread_by="b"
    )
    clusters_df = checkpoint(select_columns(numbered_df, "b", cluster="position - 1"))
    borders_df = (
        edges_to_core_df.join(cores_df, "a", "left_anti")
        .join(clusters_df, "b")
        .groupBy("a")
        .min("cluster")
    )
    return union_all(
        [
            with_columns(clusters_df.toDF("fragment", "cluster"), role="'core'"),
            with_columns(borders_df.toDF("fragment", "cluster"), role="'border'"),
        ]
    )


def density_clustering(
    points_df: DataFrame, radius: float, min_points: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Run DBSCAN and return each point's `role` (core, border or noise) and `cluster`.

    A core point has at least `min_points` within the radius, including itself. Clusters are
    numbered from 0 in order of their smallest core id. A border point is assigned to the
    lowest-numbered cluster among its core neighbours.
    """
    points_df = checkpoint(points_df.select("id", "vector"))
    distinct_df = checkpoint(deduplicate_points(points_df))
    num_distinct = distinct_df.count()
    if not num_distinct:
        return create_empty_df(points_df.sparkSession, CLUSTER_COLUMNS)
    tree = fit_cell_tree(distinct_df, num_distinct, cell_size)
    assigned_df = checkpoint(
        apply_per_cell(
            tree,
            with_home_cell(distinct_df, tree),
            partial(
                _assign_fragment_representatives, radius=radius, min_points=min_points
            ),
            "id string, vector array<double>, weight bigint, cell bigint,"
            " fragment string, settled boolean, scout boolean",
        )
    )
    roles_df = _classify_fragments(assigned_df, tree, radius, min_points)
    vector_labels_df = assigned_df.select("vector", "fragment").join(
        roles_df, "fragment", "left"
    )
    labelled_df = salted_join(points_df, vector_labels_df, "vector", spread_by="id")
    return labelled_df.fillna({"role": "noise", "cluster": NOISE_CLUSTER}).select(
        *CLUSTER_COLUMNS
    )
