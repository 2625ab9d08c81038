"""Tests of the forward algorithm against exhaustive segmentation, and of held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.language import identify_language, train_language_model
from ledgerloom.llm.lattice import Lattice, Vocabulary
from ledgerloom.llm.tables import read_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

VOCABULARY = Vocabulary(
    [" a", " ab", "ab", "ba", "aba", "bab", "é", "aé", "ke", "li", "xy"]
)
WORDS = ["abababa", "", "aéb", "q", "bab"]
OTHER_SYLLABLES = "xy qw jh pf dg"


def enumerate_segmentations(text: bytes) -> list[list[int]]:
    if not text:
        return [[]]
    prefixes = [
        (n, piece)
        for n, piece in enumerate(VOCABULARY.pieces)
        if text.startswith(piece)
    ]
    return [
        [n, *rest]
        for n, piece in prefixes
        for rest in enumerate_segmentations(text[len(piece) :])
    ]


def test_likelihoods_and_counts_sum_over_all_segmentations():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY)), 2).T
    word_counts = np.array([1, 2, 3, 4, 5])
    expected_counts = np.zeros(len(VOCABULARY))
    likelihoods = []
    for word, weight in zip(WORDS, word_counts):
        segmentations = enumerate_segmentations(f" {word}".encode())
        segmentation_probs = np.array(
            [probs[segmentation].prod(axis=0) for segmentation in segmentations]
        )
        likelihoods.append(segmentation_probs.sum(axis=0))
        for segmentation, prob in zip(segmentations, segmentation_probs[:, 0]):
            np.add.at(expected_counts, segmentation, weight * prob / likelihoods[-1][0])

    lattice = Lattice(VOCABULARY, pa.array(WORDS))
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(np.log(probs[:, 0]), word_counts) == pytest.approx(
        expected_counts
    )


def test_very_long_word_is_scored_without_truncation():
    log_probs = np.full((len(VOCABULARY), 1), -2.0)
    scores = Lattice(VOCABULARY, pa.array(["q" * 99_999, "q"])).log_likelihoods(
        log_probs
    )
    assert scores.ravel().tolist() == [-200_000, -4]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, generate_text(1, 300), "aa"),
        (2, generate_text(2, 300, OTHER_SYLLABLES), "xx"),
        (3, "12", "num"),
    ]
    rows += [
        (4, None, "nulls"),
        (5, generate_text(3, 300), None),
        (6, rows[1][1], "yy"),
    ]
    return train_language_model(
        with_conflicting_columns(create_df(spark, rows)), VOCABULARY
    )


def test_trains_only_on_labelled_text_with_letters(model):
    assert model.languages == ["aa", "xx", "yy"]
    assert np.exp(model.log_probs).sum(axis=0) == pytest.approx(1, rel=1e-4)


def test_edge_case_rows_and_ties(spark, model):
    mixed_text = f"{generate_text(1, 2000)} {generate_text(2, 9000, OTHER_SYLLABLES)}"
    docs_df = with_conflicting_columns(
        create_df(spark, [*build_edge_case_rows(), (99, mixed_text)])
    )
    predictions = identify_language(docs_df, model).collect()
    assert len(predictions) == len(build_edge_case_rows()) + 1
    assert_conflicting_columns_preserved(predictions)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            0 < row.score <= 1
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )
    by_id = {row.doc_id: (row.lang_pred, round(row.score, 3)) for row in predictions}
    assert (by_id[None], by_id[99]) == (("aa", 1), ("xx", 0.5))


def test_empty_input(spark, model):
    assert identify_language(create_df(spark, []), model).count() == 0
    empty_model = train_language_model(create_df(spark, []), VOCABULARY)
    assert (
        identify_language(create_df(spark, [(1, "text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy_on_sample(compiling_spark, sample_dir):
    docs_df = read_table(compiling_spark, sample_dir, "documents")
    predictions = (
        queries.document_languages(compiling_spark, sample_dir)
        .join(docs_df, "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert 0.2 < len(held_out) / docs_df.count() < 0.3
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97
