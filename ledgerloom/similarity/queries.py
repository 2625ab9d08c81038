"""Entry points for feature vectors, peers and clusters."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import DEFAULT_RUN_DATE
from ledgerloom.functions.sql import to_aliased_columns
from ledgerloom.operators.density import NOISE_CLUSTER, density_clustering
from ledgerloom.session import checkpoint, run_concurrently
from ledgerloom.similarity import clusters, peers
from ledgerloom.similarity.features import CLUSTER_FEATURES, FeatureMatrix
from ledgerloom.sources.store import Store
from ledgerloom.warehouse.market import open_market
from ledgerloom.warehouse.model import FACT_PEER_MAPPING


def company_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised feature matrix used for peers and clusters, in long format."""
    return FeatureMatrix(open_market(spark, data_dir)).long_form()


def nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five nearest peers by financial profile, using exact search."""
    return peers.find_peers(open_market(spark, data_dir))


def nearest_peers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five peers per symbol using approximate search, for very large markets."""
    return peers.find_peers(open_market(spark, data_dir), approximate=True)


def peer_mapping_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Export peers as CSV, load them into the warehouse, and return them with names and sectors."""
    store = Store(spark, store_dir)
    market = open_market(spark, data_dir)
    peers.export_peers(store, market)
    peers.load_peers(store, market, run_date)
    return peers.with_peer_details(store.read(FACT_PEER_MAPPING), market.directory)


def peer_sector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a company's financial peers come from its own sector."""
    market = open_market(spark, data_dir)
    return peers.sector_agreement(peers.find_peers(market), market.sectors)


def kmeans_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate cluster counts by inertia and silhouette score, and flag the best."""
    return clusters.compare_cluster_counts(FeatureMatrix(open_market(spark, data_dir)))


def company_clusters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    labels: Sequence[str] = clusters.CLUSTER_LABELS,
) -> DataFrame:
    """Cluster companies with k-means, and publish the cluster means and a sector crosstab."""
    store = Store(spark, store_dir)
    market = open_market(spark, data_dir)
    features = FeatureMatrix(market)
    assignments = checkpoint(
        clusters.cluster_companies(features, market.sectors, labels)
    )
    publish_jobs = [
        lambda: store.publish(
            "cluster_means", clusters.cluster_means(assignments, features), "csv"
        ),
        lambda: store.publish(
            "cluster_sectors", clusters.sector_crosstab(assignments), "csv"
        ),
    ]
    run_concurrently(spark, publish_jobs)
    return assignments


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project company profiles onto their first two principal components."""
    return clusters.principal_components(FeatureMatrix(open_market(spark, data_dir)))


def density_clusters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run density-based clustering, and publish the cluster sizes and the noise point count."""
    store = Store(spark, store_dir)
    points = FeatureMatrix(open_market(spark, data_dir)).points(CLUSTER_FEATURES)
    assignments = density_clustering(
        points, clusters.DENSITY_RADIUS, clusters.DENSITY_MIN_POINTS
    )
    assignments = checkpoint(assignments.withColumnRenamed("id", "symbol"))
    sizes_df = store.publish(
        "density_cluster_sizes", assignments.groupBy("cluster").count(), "csv"
    ).read()
    summary_columns = to_aliased_columns(
        clusters=f"count_if(cluster != {NOISE_CLUSTER})",
        noise_points=f"coalesce(sum(count) FILTER (WHERE cluster = {NOISE_CLUSTER}), 0)",
    )
    store.report("density_clusters", **sizes_df.agg(*summary_columns).first().asDict())
    return assignments
