"""Tests for k-NN, connected components, DBSCAN, k-means and isolation forest vs. brute force."""

import numpy as np
import pytest

from ledgerloom.operators import kmeans
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.density import density_clustering
from ledgerloom.operators.forest import expected_depth, with_isolation_scores
from ledgerloom.operators.frames import create_local_df
from ledgerloom.operators.neighbours import (
    find_nearest_neighbours,
    find_point_neighbours,
)
from ledgerloom.operators.space import CellTree, fit_cell_tree
from tests import brute_force
from tests.brute_force import create_points_df
from tests.comparison import assert_same_rows


def cloud(size: int, dimensions: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(size, dimensions))


def stack_and_shuffle(*arrays) -> np.ndarray:
    return np.random.default_rng(0).permutation(np.vstack(arrays))


def test_reach_finds_cell_of_every_point_within_radius():
    vectors = cloud(1500, 3)
    tree = CellTree(vectors[:300], depth=7)
    point_cell_pairs = set(zip(*tree.reach(vectors, 0.4)))
    query_idx, neighbour_idx = np.nonzero(brute_force.distances(vectors) <= 0.4)
    assert set(zip(query_idx, tree.locate(vectors)[neighbour_idx])) <= point_cell_pairs
    assert len(point_cell_pairs) < len(vectors) * tree.cells / 10


NEIGHBOUR_CASES = {
    "cloud": cloud(1200, 10),
    "copies, multiples and zeros": stack_and_shuffle(
        cloud(200, 4),
        [[1, 2, 3, 4]] * 120,
        np.outer(range(30), [0.1, 0.7, 0, 3]),
        np.zeros((8, 4)),
    ),
    "lattice": np.sign(cloud(400, 4).round()),
    "mostly opposed": np.array(
        [[1, 0], [-1, 0.1], [-1, 0], [0, 0], [-2, -0.1], [-1, 3], [0, 0]]
    ),
    "fewer than asked for": cloud(3, 2),
    "alone": cloud(1, 2),
}


@pytest.mark.parametrize("case", NEIGHBOUR_CASES)
def test_nearest_neighbours_match_brute_force(spark, case):
    vectors = NEIGHBOUR_CASES[case]
    neighbours_df = find_nearest_neighbours(
        create_points_df(spark, vectors), 5, cell_size=max(len(vectors) // 20, 2)
    )
    assert_same_rows(neighbours_df, brute_force.neighbours(vectors, 5))


@pytest.mark.parametrize("case", ["copies, multiples and zeros", "mostly opposed"])
def test_single_point_neighbours_match_brute_force(spark, case):
    vectors = NEIGHBOUR_CASES[case]
    points_df = create_points_df(spark, vectors)
    expected = brute_force.neighbours(vectors, 5)
    for query_id in (*brute_force.ids(4), "absent"):
        assert_same_rows(
            find_point_neighbours(points_df, query_id, 5),
            [r for r in expected if r["id"] == query_id],
        )


def test_oversized_cells_are_split_again(spark, monkeypatch):
    monkeypatch.setattr("ledgerloom.operators.space._MAX_DEPTH", 2)
    vectors = cloud(600, 2) * 12
    points_df = create_points_df(spark, vectors)
    assert fit_cell_tree(points_df, len(vectors), cell_size=40).parts == 4
    neighbours_df = find_nearest_neighbours(points_df, 5, cell_size=40)
    assert_same_rows(neighbours_df, brute_force.neighbours(vectors, 5))
    clusters_df = density_clustering(points_df, 1.5, 3, cell_size=40)
    assert [row[1:] for row in sorted(clusters_df.collect())] == brute_force.dbscan(
        vectors, 1.5, 3
    )


def test_approximate_neighbour_search_has_high_recall(spark):
    vectors = cloud(4000, 10)
    exact_pairs = {
        (row["id"], row["neighbour"]) for row in brute_force.neighbours(vectors, 5)
    }
    approx_rows = find_nearest_neighbours(
        create_points_df(spark, vectors), 5, budget=1000, cell_size=64
    ).collect()
    assert len(approx_rows) == len(exact_pairs)
    assert (
        np.mean([(row.id, row.neighbour) in exact_pairs for row in approx_rows]) > 0.95
    )


@pytest.mark.parametrize("tasks", [1, 3, 16])
def test_connected_components_of_chain_and_star_graphs(spark, tasks):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    chain = brute_force.ids(120)
    edges = [
        *zip(chain, chain[1:]),
        *(("star", f"ray{n}") for n in range(60)),
        ("loop", "loop"),
    ]
    edges_df = create_local_df(spark, edges + edges[:5], {"a": "string", "b": "string"})
    expected = dict.fromkeys(chain, chain[0]) | {"star": "ray0"}
    expected |= {f"ray{n}": "ray0" for n in range(60)}
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())


DENSITY_CASES = {
    "near the density at which clusters merge": (cloud(1200, 2) * 22, 3),
    "heavy tails": (np.random.default_rng(3).standard_t(3, size=(1000, 9)) / 2, 3),
    "a chain of exact steps, two blobs and copies": (
        stack_and_shuffle(
            np.outer(range(150), [0.9, 1.2]),
            cloud(300, 2) - 20,
            cloud(300, 2) - 28,
            [[90, -90]] * 400,
            [[-90, 90]] * 2,
        ),
        3,
    ),
    "borders between clusters": (cloud(700, 2, seed=5) * 12, 6),
    "only noise": (np.eye(2) * 9, 3),
}


@pytest.mark.parametrize("case", DENSITY_CASES)
def test_density_clustering_matches_brute_force_dbscan(spark, case):
    vectors, min_points = DENSITY_CASES[case]
    clusters_df = density_clustering(
        create_points_df(spark, vectors), 1.5, min_points, cell_size=40
    )
    expected = brute_force.dbscan(vectors, 1.5, min_points)
    assert [row[1:] for row in sorted(clusters_df.collect())] == expected


def test_kmeans_finds_small_outlier_clusters(spark):
    blobs = (cloud(400, 3, seed) + 5 * seed for seed in range(3))
    vectors = stack_and_shuffle(*blobs, [[0, 0, 9]] * 600, [[400, 0, 0], [0, -500, 0]])
    vectors -= vectors.mean(axis=0)
    points_df = create_points_df(spark, vectors)

    fits = kmeans.fit_kmeans(points_df, [2, 4, 6], starts=10, seed=1)
    assert [fit.k for fit in fits] == [2, 4, 6]
    for fit in fits:
        assignments = kmeans.assign_clusters(points_df, fit).orderBy("id").toPandas()
        labels = assignments.cluster.to_numpy()
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in range(fit.k)]
        )
        assert fit.means == pytest.approx(centroids)
        assert fit.inertia == pytest.approx(np.square(assignments.distance).sum())
        assert fit.inertia <= 1.05 * brute_force.find_lowest_inertia(vectors, fit.k)
        assert fit.silhouette == pytest.approx(
            brute_force.silhouette(vectors, labels), abs=0.02
        )


def test_kmeans_with_many_more_points_than_candidates(spark):
    rng = np.random.default_rng(5)
    vectors = (
        rng.standard_t(4, size=(9000, 9)) + 2 * np.eye(9)[rng.integers(0, 3, 9000)]
    )
    points_df = create_points_df(spark, vectors)
    for fit in kmeans.fit_kmeans(points_df, [3, 8], starts=10, seed=42):
        labels = (
            kmeans.assign_clusters(points_df, fit)
            .orderBy("id")
            .toPandas()
            .cluster.to_numpy()
        )
        nearest_centroid = np.linalg.norm(vectors[:, None] - fit.means, axis=2).argmin(
            axis=1
        )
        assert (labels == nearest_centroid).mean() >= 0.99
        assert fit.inertia <= 1.05 * brute_force.find_lowest_inertia(vectors, fit.k)
        assert fit.silhouette == pytest.approx(
            brute_force.silhouette(vectors, labels), abs=0.01
        )


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        kmeans.fit_kmeans(create_points_df(spark, cloud(50, 2)), [3], starts=2, seed=1)


def test_kmeans_requires_more_distinct_points_than_clusters(spark):
    points_df = create_points_df(spark, [[0, 1], [0, 1], [5, 0], [-5, -2]])
    assert [
        fit.k for fit in kmeans.fit_kmeans(points_df, range(2, 10), starts=3, seed=1)
    ] == [2]


def test_isolation_forest_detects_outliers_regardless_of_partitioning(spark):
    vectors = np.vstack([cloud(15, 5) * 3 + 12, cloud(2000, 5), np.ones((2, 5))])
    points_df = create_points_df(spark, vectors)
    scores, repartitioned_scores = (
        np.array(
            [
                row.score
                for row in sorted(
                    with_isolation_scores(df, 100, 256, seed=42).collect()
                )
            ]
        )
        for df in (points_df, points_df.repartition(5))
    )
    assert set(np.argsort(-scores)[:15]) == set(range(15))
    assert 0.35 < np.median(scores) < 0.5
    assert scores[-1] == scores[-2]
    assert np.array_equal(scores, repartitioned_scores)


def test_isolation_scores_match_formula_when_all_trees_have_same_structure(spark):
    scored_df = with_isolation_scores(
        create_points_df(spark, [[9, 1]] + [[0, 1]] * 7), 10, 256, seed=1
    )
    path_lengths = np.array([1] + [1 + expected_depth(7)] * 7)
    expected = 2 ** (-path_lengths / expected_depth(8))
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(expected)
