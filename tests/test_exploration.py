"""Test exploratory results that cannot be expressed exactly in plain SQL."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from ledgerloom.exploration import distributions, queries
from ledgerloom.operators.frames import create_local_df
from ledgerloom.operators.ranking import with_row_number
from tests.comparison import published
from tests.deliveries import history


def test_normality_test_distinguishes_normal_from_skewed_data(spark):
    def check_normality(values):
        df = create_local_df(
            spark, list(enumerate(values)), {"id": "int", "v": "double"}
        )
        return distributions.run_normality_test(
            with_row_number(df, ["v", "id"]), "v"
        ).first()

    normal_values = [NormalDist().inv_cdf((n + 0.5) / 400) for n in range(400)]
    assert check_normality(normal_values).p_value > 0.99
    assert check_normality(np.exp(normal_values)).is_normal is False
    assert (
        check_normality(normal_values[:7])[2:]
        == check_normality([0.1] * 50)[2:]
        == (None,) * 5
    )


def test_publishes_sales_growth_histogram(spark, deliver, store):
    input_dir = deliver(profitandloss=history("A", sales=[100, 110, None, 330, 0, 5]))
    assert queries.sales_growth_normality(spark, input_dir, store.root.path).first()[
        :2
    ] == (2, 5)
    histogram = published(store, "sales_growth_histogram").sort_values("bin")
    assert list(histogram.n) == [1, *[0] * 48, 1]
