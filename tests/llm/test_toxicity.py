"""Test the string kernel against brute force, and toxicity scores on held-out and obfuscated text."""

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.string_kernel import DECAY, MAX_SKIPPED, POWER, LandmarkIndex
from ledgerloom.llm.tables import read_table
from ledgerloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    generate_labelled_sentences,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def reference_kernel(left: str, right: str) -> float:
    def subsequence_weights(word: str) -> Counter:
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), 3):
            if indices[-1] - indices[0] - 2 <= MAX_SKIPPED:
                weights["".join(padded[i] for i in indices)] += DECAY ** (
                    indices[-1] - indices[0]
                )
        return weights

    def dot(a: str, b: str) -> float:
        return sum(
            weight * subsequence_weights(b)[subseq]
            for subseq, weight in subsequence_weights(a).items()
        )

    return (dot(left, right) / np.sqrt(dot(left, left) * dot(right, right))) ** POWER


def test_kernel_and_landmark_features_match_reference():
    landmarks = ["banana", "nab", "ñandú"]
    words = ["bandana", "a", "ñ😀andú", "banana", "abcdefghijk"]
    index = LandmarkIndex(pa.array(landmarks))
    expected = np.array(
        [[reference_kernel(word, landmark) for landmark in landmarks] for word in words]
    )
    assert index.kernel(pa.array(words)) == pytest.approx(expected, abs=1e-6)
    whitening = index.whitening()
    features = [
        index.kernel(pa.array(batch)) @ whitening for batch in (words, landmarks)
    ]
    assert features[0] @ features[1].T == pytest.approx(expected, abs=1e-5)


@pytest.fixture(scope="module")
def model(spark):
    sentences, labels = generate_labelled_sentences()
    labels += [(None, 1), (1, None), (123_456, 1), labels[0]]
    docs_df = with_conflicting_columns(create_df(spark, sentences))
    return train_toxicity_model(docs_df, create_df(spark, labels, "labels"))


def scores(spark, model, *texts: str) -> list[float]:
    return [
        row.score
        for row in score_toxicity(
            create_df(spark, [*enumerate(texts)]), model
        ).collect()
    ]


def test_flags_obfuscated_insults_but_not_unseen_clean_words(spark, model):
    # Synthetic sentences with mild insults, deliberately misspelled.
    insults = [
        "IDIOT!",
        "idixot",
        "stuupid",
        "m.o.r.o.n",
        "i d i o t",
        "pa-the-tic",
        "pathextic",
    ]
    assert min(scores(spark, model, *(f"bake {word} limo." for word in insults))) > 0.5
    clean_texts = [
        generate_text(999, 40),
        "The studio is on a path.",
        "More on this idea.",
    ]
    assert max(scores(spark, model, *clean_texts)) < 0.5


def test_detects_toxicity_at_end_of_long_text(spark, model):
    text = generate_text(5, 100_000)
    clean_score, toxic_score = scores(
        spark, model, text, f"{text}. Idiot. Stupid. Moron. Pathetic."
    )
    assert clean_score < 0.5 < toxic_score


def test_edge_cases_score_as_non_toxic_and_preserve_columns(spark, model):
    docs_df = with_conflicting_columns(
        create_df(spark, [*build_edge_case_rows(), (99, "moron")])
    )
    scored = score_toxicity(docs_df, model).collect()
    assert [0 <= row.score < 0.5 for row in scored] == [True] * len(
        build_edge_case_rows()
    ) + [False]
    assert_conflicting_columns_preserved(scored)
    existing_score_df = docs_df.selectExpr("*", "'mine' AS score")
    assert (
        drop_toxic(existing_score_df, model).collect()
        == existing_score_df.collect()[:-1]
    )
    assert score_toxicity(create_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.25), ([(1, 0)], 0.25), ([(1, 1)], 0.75), ([(1, 0), (2, 1)], 0.5)],
)
def test_uninformative_training_data_gives_constant_score(spark, labels, score):
    docs_df = create_df(spark, [(1, None), (2, "")])
    model = train_toxicity_model(docs_df, create_df(spark, labels, "labels"))
    assert scores(spark, model, "a text", None) == pytest.approx([score, score])


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    sentences, labels = generate_labelled_sentences()
    flipped_labels = [
        (doc_id, toxic ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, toxic in labels
    ]
    corpus_dirs = (
        write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=sentences, labels=label_rows
        )
        for label_rows in (labels, flipped_labels)
    )
    baseline_scores, flipped_scores = (
        sorted(queries.toxicity_scores(spark, path).collect()) for path in corpus_dirs
    )
    assert baseline_scores == flipped_scores
    assert [row.predicted for row in baseline_scores] == [toxic for _, toxic in labels]


def test_held_out_accuracy_on_sample_data(compiling_spark, sample_dir):
    labels_df = read_table(compiling_spark, sample_dir, "labels")
    predictions = (
        queries.toxicity_scores(compiling_spark, sample_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    positive_rates = predictions[predictions.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.6
