"""Connected components by iterative graph contraction, based on Lulli et al. (2017).

Each task finds the local components of its edges and picks a representative node (`centre`) for
each. A node in several local components links their centres, and these links form the next, smaller
graph. Centres are picked in a new random order each iteration, so even a long chain shrinks by a
constant factor.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import with_columns, to_aliased_columns, select_columns
from ledgerloom.operators.joins import salted_join
from ledgerloom.session import checkpoint

# Number of Arrow batches of edges that a task contracts at a time; bounds its memory usage.
_BATCHES_PER_CHUNK = 64


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components joined by edges, labelling each node with its component's min index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
    return labels


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.concat_batches(chunk)
        endpoints = pa.concat_arrays([edges["a"], edges["b"]])
        order = np.argsort(np.concatenate([edges["a_draw"], edges["b_draw"]]))
        encoded = endpoints.take(order).dictionary_encode()
        codes = np.empty(len(endpoints), dtype=int)
        codes[order] = encoded.indices
        nodes = encoded.dictionary
        labels = merge_labels(np.arange(len(nodes)), *codes.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "centre": nodes.take(labels)})


def _compute_node_centres(edges_df: DataFrame, seed: int) -> DataFrame:
    """Return each node's `centres`: at most one per chunk of edges, regardless of its degree."""
    node_type = dict(edges_df.dtypes)["a"]
    # Rebalancing co-locates a node's edges, but splits those of very high-degree nodes.
    # Sorting keeps task retries deterministic: the same chunks produce the same centres.
    sorted_df = edges_df.hint("rebalance", "b").sortWithinPartitions("b", "a")
    hashed_df = with_columns(
        sorted_df, a_draw=f"xxhash64(a, {seed})", b_draw=f"xxhash64(b, {seed})"
    )
    contracted_df = hashed_df.mapInArrow(
        _contract_edge_batches, f"node {node_type}, centre {node_type}"
    )
    aggs = to_aliased_columns(centres="sort_array(collect_set(centre))")
    return checkpoint(contracted_df.groupBy("node").agg(*aggs))


def _compose_labels(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Compose the labels of two contractions. A centre with no remaining edges keeps its label."""
    joined_df = salted_join(
        earlier_df, later_df.toDF("component", "merged"), "component", "node", "left"
    )
    return checkpoint(
        select_columns(joined_df, "node", component="coalesce(merged, component)")
    )


def label_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` with a representative of its `component`.

    Edges are (`a`, `b`) pairs. Self-loops are dropped, so nodes with no other edge are omitted.
    """
    edges_df = edges_df.select("a", "b").filter("a != b")
    contractions = []
    while not contractions or not edges_df.isEmpty():
        centres_df = _compute_node_centres(edges_df, seed=len(contractions))
        contractions.append(select_columns(centres_df, "node", component="centres[0]"))
        edges_df = select_columns(
            centres_df, a="explode(centres)", b="centres[0]"
        ).filter("a != b")
    labels_df = contractions.pop()
    for earlier_df in reversed(contractions):
        labels_df = _compose_labels(earlier_df, labels_df)
    return labels_df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Like `label_components`, but label each component with its smallest node."""
    labels_df = label_components(edges_df)
    min_nodes_df = labels_df.groupBy("component").agg(
        *to_aliased_columns(smallest="min(node)")
    )
    return select_columns(
        salted_join(labels_df, min_nodes_df, "component", "node"),
        "node",
        component="smallest",
    )
