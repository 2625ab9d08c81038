"""K-nearest-neighbour search by cosine similarity, without an all-pairs comparison.

A point's top matches in its own cell give a lower bound on the similarity of its true neighbours.
On the unit sphere that bound is a search radius, and only cells within it can hold better matches.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import (
    with_columns,
    literal,
    to_aliased_columns,
    select_columns,
)
from ledgerloom.operators.frames import create_empty_df, with_totals
from ledgerloom.operators.joins import salted_join
from ledgerloom.operators.ranking import top_n_rows
from ledgerloom.operators.space import (
    CELL_SIZE,
    CellTree,
    fit_cell_tree,
    apply_per_cell,
    replicate_to_cells,
    cogroup_cells,
    with_home_cell,
)
from ledgerloom.operators.vectors import iter_blocks, to_matrix, vector_length
from ledgerloom.session import checkpoint

NEIGHBOUR_COLUMNS = {
    "id": "string",
    "position": "int",
    "neighbour": "string",
    "similarity": "double",
}

# Similarities that are equal when rounded to this precision tie; ties are broken by ascending id.
TIE_PRECISION = 1e-9


def _route_queries(
    cell: pa.RecordBatch, tree: CellTree, count: int, max_cells: int | None
) -> Iterator[pa.RecordBatch]:
    """Route each distinct vector, with its similarity lower bound, to the cells it must search."""
    cell_vectors = to_matrix(cell)
    queries = cell.filter(np.asarray(cell["position"]) == 1).select(["id", "vector"])
    for block in iter_blocks(len(queries), max(len(cell), tree.cells)):
        query_vectors = to_matrix(queries[block])
        if len(cell) >= count:
            min_similarity = (
                np.partition(query_vectors @ cell_vectors.T, -count)[:, -count]
                - 2 * TIE_PRECISION
            )
        else:
            min_similarity = np.full(len(query_vectors), -np.inf)
        routes = tree.reach(
            query_vectors, np.sqrt(2 - 2 * min_similarity), limit=max_cells
        )
        yield replicate_to_cells(
            queries[block].append_column("floor", pa.array(min_similarity)), routes
        )


def _search_cell(
    cell: pa.RecordBatch, visitors: pa.RecordBatch, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the cell's top `count` matches for each query in `visitors`, at or above its `floor`."""
    cell_vectors = to_matrix(cell)
    for block in iter_blocks(len(visitors), len(cell)):
        queries = visitors[block]
        similarities = to_matrix(queries) @ cell_vectors.T
        hits = np.flatnonzero(similarities >= np.asarray(queries["floor"])[:, None])
        query_idx, neighbour_idx = np.divmod(hits, len(cell))
        similarity = similarities.ravel()[hits]
        quantised_similarity = np.rint(similarity / TIE_PRECISION)
        order = np.lexsort((neighbour_idx, -quantised_similarity, query_idx))
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < count
        ]
        yield pa.record_batch(
            {
                "original": queries["id"].take(query_idx[top_idx]),
                "neighbour": cell["id"].take(neighbour_idx[top_idx]),
                "similarity": similarity[top_idx],
                "grade": quantised_similarity[top_idx],
            }
        )


def _merge_top_matches(matches_df: DataFrame, count: int) -> DataFrame:
    """Collect each query's top `count` matches across cells into an array, most similar first."""
    top_df = top_n_rows(
        matches_df, [F.desc("grade"), "neighbour"], count, by=["original"]
    )
    sorted_matches = "sort_array(collect_list(struct(position, neighbour, similarity)))"
    return top_df.groupBy("original").agg(
        *to_aliased_columns(short_list=sorted_matches)
    )


def _with_canonical_ids(
    points: DataFrame, candidates_df: DataFrame, max_duplicates: int
) -> DataFrame:
    """Map each point's `id` to `original`, the lowest id with the same vector.

    Only vectors with `max_duplicates` candidates can have more points, so only those need a join.
    """
    complete_df = candidates_df.filter(f"copies < {max_duplicates}").select(
        "id", "original"
    )
    capped_df = candidates_df.filter(f"position = {max_duplicates}").select(
        "vector", "original"
    )
    if capped_df.isEmpty():
        return complete_df
    duplicates_df = salted_join(points, capped_df, "vector", spread_by="id")
    return checkpoint(complete_df.unionByName(duplicates_df.drop("vector")))


def _normalise_vectors(points: DataFrame) -> DataFrame:
    unit_vector = "transform(vector, x -> if(length > 1e-12, x / length, 0D))"
    return select_columns(
        with_columns(points, length=vector_length("vector")), "id", vector=unit_vector
    )


def find_point_neighbours(points: DataFrame, point_id: str, count: int) -> DataFrame:
    """Return the `find_nearest_neighbours` rows for one point, in a single scan of the others."""
    points = _normalise_vectors(points)
    is_query = F.col("id") == point_id
    pairs_df = with_totals(
        points.filter(~is_query).toDF("neighbour", "other"), points.filter(is_query)
    )
    cosine = "aggregate(zip_with(vector, other, (a, b) -> a * b), 0D, (sum, term) -> sum + term)"
    order = [F.expr(f"rint(similarity / {literal(TIE_PRECISION)})").desc(), "neighbour"]
    top_df = top_n_rows(
        with_columns(pairs_df.filter("id IS NOT NULL"), similarity=cosine), order, count
    )
    return top_df.select(*NEIGHBOUR_COLUMNS)


def find_nearest_neighbours(
    points: DataFrame, count: int, budget: int | None = None, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find each point's `count` most similar other points. Zero vectors have similarity 0 to all.

    The result is exact unless `budget` limits the comparisons per point. In that case only the
    closest cells within the budget are searched, so some neighbours may be missed.
    """
    points = checkpoint(_normalise_vectors(points))
    # Duplicate vectors share one query, so fetch one extra match to allow for the self-match.
    # Likewise, only the first `fetch_count` ids of a duplicated vector can ever be neighbours.
    fetch_count = count + 1
    candidates_df = checkpoint(
        with_columns(
            top_n_rows(points, ["id"], fetch_count, by=["vector"]),
            original="min(id) OVER (PARTITION BY vector)",
            copies="count(*) OVER (PARTITION BY vector)",
        )
    )
    candidate_count = candidates_df.count()
    if not candidate_count:
        return create_empty_df(points.sparkSession, NEIGHBOUR_COLUMNS)

    tree = fit_cell_tree(candidates_df, candidate_count, cell_size)
    max_cells = budget and math.ceil(budget * tree.cells / candidate_count)
    indexed_df = with_home_cell(candidates_df.drop("original", "copies"), tree)
    queries_df = apply_per_cell(
        tree,
        indexed_df,
        partial(_route_queries, tree=tree, count=fetch_count, max_cells=max_cells),
        "id string, vector array<double>, floor double, cell bigint",
    )
    matches_df = cogroup_cells(
        tree,
        indexed_df.drop("position"),
        queries_df,
        partial(_search_cell, count=fetch_count),
        "original string, neighbour string, similarity double, grade double",
    )
    id_map_df = _with_canonical_ids(points, candidates_df, fetch_count)
    top_df = _merge_top_matches(matches_df, fetch_count)
    non_self_matches = (
        f"slice(filter(short_list, entry -> entry.neighbour != id), 1, {count})"
    )
    joined_df = salted_join(
        id_map_df, top_df, "original", spread_by="id", only_crowded=True
    )
    return joined_df.selectExpr("id", f"posexplode({non_self_matches})").selectExpr(
        "id", "pos + 1 AS position", "col.neighbour", "col.similarity"
    )
