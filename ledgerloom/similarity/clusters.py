"""K-means clustering and PCA projection of companies by financial profile."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import (
    with_columns,
    literal,
    lookup,
    to_aliased_columns,
    select_columns,
)
from ledgerloom.operators.frames import create_local_df
from ledgerloom.operators.kmeans import Clustering, assign_clusters, fit_kmeans
from ledgerloom.similarity.features import CLUSTER_FEATURES, FeatureMatrix

CLUSTER_COUNTS = range(2, 10)
KMEANS_STARTS = 10
SEED = 42

DENSITY_RADIUS = 1.5
DENSITY_MIN_POINTS = 3

# Default labels, indexed by cluster id. Ids are arbitrary, so the labels are neutral; analysts can
# pass their own after reviewing the cluster profiles.
CLUSTER_LABELS = tuple(f"Group {letter}" for letter in "ABCDEFGHI")

SELECTION_COLUMNS = {
    "k": "int",
    "inertia": "double",
    "silhouette": "double",
    "is_best": "boolean",
}


def _fit_candidates(features: FeatureMatrix, seed: int) -> list[Clustering]:
    return fit_kmeans(
        features.points(CLUSTER_FEATURES), CLUSTER_COUNTS, KMEANS_STARTS, seed
    )


def _select_best_clustering(candidates: Sequence[Clustering]) -> Clustering:
    """Return the candidate with the highest silhouette score, breaking ties by smaller k.

    Falls back to a single cluster if there are no candidates.
    """
    origin = np.zeros((1, len(CLUSTER_FEATURES)))
    return max(
        candidates,
        key=lambda model: model.silhouette,
        default=Clustering(origin, origin),
    )


def compare_cluster_counts(features: FeatureMatrix, seed: int = SEED) -> DataFrame:
    """Return the inertia and silhouette score of the best k-means model for each k."""
    models = _fit_candidates(features, seed)
    rows = [
        (m.k, m.inertia, m.silhouette, m is _select_best_clustering(models))
        for m in models
    ]
    return create_local_df(features.filled.sparkSession, rows, SELECTION_COLUMNS)


def cluster_companies(
    features: FeatureMatrix,
    sectors: DataFrame,
    labels: Sequence[str] = CLUSTER_LABELS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each symbol to a cluster using the best k, and add its sector and cluster label."""
    best_model = _select_best_clustering(_fit_candidates(features, seed))
    assignments = assign_clusters(features.points(CLUSTER_FEATURES), best_model)
    assignments = assignments.withColumnRenamed("id", "symbol").join(
        sectors, "symbol", "left"
    )
    label_by_id = {i: f"Cluster {i}" for i in range(best_model.k)} | dict(
        enumerate(labels)
    )
    labelled_df = with_columns(
        assignments, cluster_label=lookup("cluster", label_by_id)
    )
    return labelled_df.select(
        "symbol", "sector", "cluster", "cluster_label", "distance"
    )


def cluster_means(assignments: DataFrame, features: FeatureMatrix) -> DataFrame:
    """Return each cluster's size and unstandardised feature means."""
    mean_exprs = {name: f"avg({name})" for name in CLUSTER_FEATURES}
    grouped = assignments.join(features.filled, "symbol").groupBy(
        "cluster", "cluster_label"
    )
    return grouped.agg(*to_aliased_columns(companies="count(*)", **mean_exprs))


def sector_crosstab(assignments: DataFrame) -> DataFrame:
    """Count listed companies by sector (rows) and cluster label (columns)."""
    listed_df = assignments.filter("sector IS NOT NULL")
    return listed_df.groupBy("sector").pivot("cluster_label").count().fillna(0)


def principal_components(features: FeatureMatrix, count: int = 2) -> DataFrame:
    """Project each symbol onto the top `count` principal components, with explained variance ratios.

    The scatter matrix is computed in a single aggregation. Each component's sign is chosen so that
    its largest absolute loading is positive.
    """
    df = features.standardised()
    names = CLUSTER_FEATURES
    index_pairs = list(combinations_with_replacement(range(len(names)), 2))
    products = df.selectExpr(
        *(f"sum({names[i]} * {names[j]})" for i, j in index_pairs)
    ).first()
    scatter_matrix = np.zeros((len(names), len(names)))
    for (i, j), total in zip(index_pairs, products):
        scatter_matrix[i, j] = scatter_matrix[j, i] = total or 0.0

    eigenvalues, eigenvectors = np.linalg.eigh(scatter_matrix)
    variance_ratios = eigenvalues.clip(0) / (eigenvalues.clip(0).sum() or 1)
    projection_exprs, explained_exprs = {}, {}
    for rank in range(1, count + 1):
        component = eigenvectors[:, -rank] * np.sign(
            max(eigenvectors[:, -rank], key=abs)
        )
        terms = (
            f"{name} * {literal(loading)}"
            for name, loading in zip(names, component.tolist())
        )
        projection_exprs[f"pc{rank}"] = " + ".join(terms)
        explained_exprs[f"explained_{rank}"] = literal(float(variance_ratios[-rank]))
    return select_columns(df, "symbol", **projection_exprs, **explained_exprs)
