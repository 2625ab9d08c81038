"""Check peers, clusters and the PCA projection of full deliveries against NumPy."""

import numpy as np
import pandas as pd
import pytest

from ledgerloom.plain_sql import load_standalone_query
from ledgerloom.similarity import queries
from ledgerloom.similarity.features import CLUSTER_FEATURES
from tests.comparison import assert_same_rows, run_sql
from tests.deliveries import history


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read_feature_table(folder: str, value_col: str = "standardised") -> pd.DataFrame:
    features = pd.DataFrame(run_sql(load_standalone_query("company_features"), folder))
    return features.pivot(index="symbol", columns="feature", values=value_col)


@pytest.fixture(scope="module")
def vectors(folder) -> np.ndarray:
    return read_feature_table(folder)[list(CLUSTER_FEATURES)].to_numpy()


def test_clusters_do_not_depend_on_partitioning(spark, small_dir):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "13")
    assert_same_rows(
        *(
            queries.company_clusters(session, small_dir)
            for session in (spark, other_session)
        )
    )


def test_pca_and_clustering_handle_zero_variance(spark, deliver):
    constant_metrics = {"sales": [3, 3, 3], "net_profit": [0.1, 0.1, 0.1]}
    input_dir = deliver(
        profitandloss=history("A", **constant_metrics)
        + history("B", 10, **constant_metrics)[1:]
    )
    assert {row[1:] for row in queries.pca_projection(spark, input_dir).collect()} == {
        (0, 0, 0, 0)
    }
    clusters_df = queries.company_clusters(spark, input_dir)
    assert clusters_df.select("cluster", "distance").collect() == [(0, 0), (0, 0)]
