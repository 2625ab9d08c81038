"""Check ranks, quantiles and histograms against pandas and NumPy.

Groups in the test data span many range partitions.
"""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.frames import create_local_df
from ledgerloom.operators.histogram import equal_width_histogram
from ledgerloom.operators.joins import salted_join
from ledgerloom.operators.ranking import (
    exact_quantiles,
    mean_percentile_rank,
    with_row_number,
    top_n_rows,
)
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    """Return skewed data: one hot group, one single-row group and a third of `x` tied at zero."""
    rng, size = np.random.default_rng(1), 900
    teams = rng.choice(["hot", "b", "c"], size - 1, p=[0.7, 0.2, 0.1]).tolist()
    return pd.DataFrame(
        {
            "id": [f"k{n}" for n in rng.permutation(size)],
            "team": ["alone", *teams],
            "x": np.where(rng.random(size) < 1 / 3, 0, rng.normal(size=size).round(1))
            + 0.0,
            "y": rng.normal(size=size),
        }
    )


@pytest.fixture(scope="module")
def rows(spark, table):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.createDataFrame(table)


def test_row_number_within_groups(rows, table):
    expected = table.sort_values(["x", "id"], ascending=[False, True])
    by_team = expected.groupby("team")
    expected = expected.assign(
        position=by_team.cumcount() + 1, group_size=by_team.id.transform("size")
    )
    assert_same_rows(
        with_row_number(rows, [F.desc("x"), "id"], ["team"]),
        expected.to_dict("records"),
    )

    top_three = (
        expected[expected.position <= 3].drop(columns="group_size").to_dict("records")
    )
    assert_same_rows(top_n_rows(rows, [F.desc("x"), "id"], 3, ["team"]), top_three)


def test_global_row_number(rows, table):
    expected = table.sort_values(["x", "id"]).assign(
        position=range(1, 901), group_size=900
    )
    assert_same_rows(with_row_number(rows, ["x", "id"]), expected.to_dict("records"))


def test_ties_get_average_rank(rows, table):
    percentiles = 100 * table.groupby("team")[["x", "y"]].rank(pct=True).mean(axis=1)
    expected = table[["id", "team"]].assign(percentile=percentiles).to_dict("records")
    assert_same_rows(mean_percentile_rank(rows, "id", ["x", "y"], ["team"]), expected)


@pytest.mark.parametrize("value", ["x", "y"])
def test_quantiles_are_exact(rows, table, value):
    quantiles = {"low": 0.0, "tenth": 0.1, "q1": 0.25, "median": 0.5, "high": 1.0}
    expected = [
        {"team": team, "n": len(values)}
        | {name: values.quantile(q) for name, q in quantiles.items()}
        for team, values in table.groupby("team")[value]
    ]
    assert_same_rows(exact_quantiles(rows, value, quantiles, "id", ["team"]), expected)


def test_salted_join_matches_plain_join(rows):
    lookup_df = rows.where("team != 'b'").groupBy("team").count()
    assert_same_rows(
        salted_join(rows, lookup_df, "team", "id"), rows.join(lookup_df, "team")
    )


def test_histogram_matches_numpy(rows, table):
    counts, edges = np.histogram(table.y, 50)
    bins = equal_width_histogram(rows, "y", 50).orderBy("bin").toPandas()
    assert list(bins.n) == list(counts)
    assert [*bins.bin_start, bins.bin_end.max()] == pytest.approx(edges)


@pytest.mark.parametrize(
    ("values", "counts"),
    [
        ([n / 10 for n in range(1, 12)], [1] * 9 + [2]),
        ([7.3, 7.3], [0] * 5 + [2] + [0] * 4),
        ([], []),
    ],
)
def test_histogram_bins_are_left_inclusive(spark, values, counts):
    bins_df = equal_width_histogram(
        create_local_df(spark, list(zip(values)), {"v": "double"}), "v", 10
    )
    assert [row.n for row in bins_df.orderBy("bin").collect()] == counts
