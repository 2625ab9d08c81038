"""Test text statistics against plain Python, and robust covariance against NumPy with outliers."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.covariance import (
    RobustCovarianceEstimator,
    chi_squared_cdf,
    chi_squared_quantile,
)
from ledgerloom.llm.quality import STATISTICS, assess_quality, with_text_statistics
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    build_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_text_stats(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = list(filter(WORD_PATTERN.search, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_robust_distances(points: np.ndarray, support: float) -> np.ndarray:
    """Return squared Mahalanobis distances from a minimum covariance determinant fit.

    Runs concentration steps with exact sorting from many random starts, then reweights once.
    """

    def squared_distances(subset: np.ndarray, fraction: float) -> np.ndarray:
        consistency_factor = fraction / chi_squared_cdf(
            chi_squared_quantile(fraction, 3), 5
        )
        centered = points - subset.mean(axis=0)
        return (
            centered
            @ np.linalg.inv(np.cov(subset.T, bias=True) * consistency_factor)
            * centered
        ).sum(1)

    subsets, rng = [], np.random.default_rng(0)
    for _ in range(30):
        subset = rng.choice(points, 6, replace=False)
        for _ in range(30):
            subset = points[
                squared_distances(subset, support).argsort()[
                    : int(support * len(points))
                ]
            ]
        subsets.append(subset)
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    return squared_distances(
        points[
            squared_distances(best_subset, support) <= chi_squared_quantile(0.975, 3)
        ],
        0.975,
    )


def test_chi_squared_quantiles_match_published_values():
    assert chi_squared_quantile(0.975, 4) == pytest.approx(11.1433, abs=1e-4)
    assert chi_squared_quantile(0.5, 1) == pytest.approx(0.4549, abs=1e-4)


def test_text_statistics_match_reference_on_edge_cases(spark):
    repetitive_texts = ["a a a", "a a a a", "a b c\na b c\n \n \nA b c", "x " * 50_000]
    rows = [*build_edge_case_rows(), *enumerate(repetitive_texts)]
    actual = with_text_statistics(
        with_conflicting_columns(create_df(spark, rows))
    ).collect()
    assert [row[-len(STATISTICS) :] for row in actual] == [
        reference_text_stats(text) for _, text in rows
    ]
    assert_conflicting_columns_preserved(actual)


def test_robust_covariance_detects_outliers_at_20_percent_contamination(spark):
    rng = np.random.default_rng(1)
    mixing_matrix = np.array([[1, 0.9, 0.5], [0, 0.3, -0.4], [0, 0, 0.5]])
    contaminated = np.vstack(
        [rng.normal(size=(800, 3)) @ mixing_matrix, rng.normal(0, 0.2, (200, 3))]
    )
    contaminated[800:] += [2, -2, 1]
    groups = {"tilted": contaminated, "round": rng.normal(50, 5, (500, 3))}
    points = np.vstack(list(groups.values()))
    columns = {
        "group": [name for name, group_points in groups.items() for _ in group_points]
    }
    columns |= {"row_hash": range(len(points))} | {
        f"x{i}": points[:, i] for i in range(3)
    }
    df = spark.createDataFrame(pa.table(columns))

    estimator = RobustCovarianceEstimator(df, [1e-3] * 3)
    scored_df = estimator.distances(
        df, estimator.estimate(0.75, random_starts=4), count=2
    )
    actual = np.array([row.distance for row in scored_df.orderBy("row_hash").collect()])
    expected = np.concatenate(
        [
            reference_robust_distances(group_points, 0.75)
            for group_points in groups.values()
        ]
    )
    assert np.sqrt(actual) == pytest.approx(np.sqrt(expected), rel=0.05, abs=0.05)
    assert actual[800:1000].min() > 50


@pytest.mark.parametrize("broadcast_rows", [0, 500_000])
def test_outliers_are_detected_per_cohort(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("ledgerloom.operators.joins.MAX_BROADCAST_ROWS", broadcast_rows)

    def generate_table_text(seed: int) -> str:
        return generate_text(seed, 200).replace(" ", "| ")

    rows = [(1000 + n, generate_text(n, 200), None, None) for n in range(40)]
    rows += [(2000 + n, generate_table_text(n), None, "tables") for n in range(40)]
    rows += [
        (3000 + n, generate_text(n, 200), "pooled", f"source {n}") for n in range(40)
    ]
    rows += [(4000, generate_text(0, 200), "copies", "copies")] * 40
    outlier_rows = [
        (1, generate_table_text(1)),
        (2, generate_text(1, 200), None, "tables"),
    ]
    outlier_rows.append((3, generate_table_text(1), "pooled"))
    unscored_rows = [
        (4, generate_table_text(1), "rare"),
        (5, None),
        (None, generate_text(1, 49)),
        (6, "a b c " * 20),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows + outlier_rows + unscored_rows)
    )

    actual = assess_quality(docs_df).collect()
    assert len(actual) == len(rows) + 7
    assert {row.doc_id for row in actual if row.base_failed} == {5, None, 6}
    assert {row.doc_id for row in actual if row.distance is None} == {4, 5, None, 6}
    assert {row.doc_id for row in actual if not row.kept} == {1, 2, 3, 5, None, 6}


def test_assess_quality_handles_empty_input(spark):
    assert assess_quality(create_df(spark, [])).count() == 0


def test_document_quality_on_sample_data(compiling_spark, sample_dir):
    actual = queries.document_quality(compiling_spark, sample_dir).collect()
    expected = [
        (doc_id, *reference_text_stats(text)) for doc_id, text in read_rows(sample_dir)
    ]
    assert sorted(row[:6] for row in actual) == sorted(expected)
    assert 0.8 < np.mean([row.kept for row in actual if not row.base_failed]) < 1
