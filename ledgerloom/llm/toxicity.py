"""Toxicity scoring with a string-kernel SVM that is robust to inserted characters and spaces."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import with_columns, select_columns
from ledgerloom.llm.columns import restore_columns, stash_columns
from ledgerloom.llm.sentence_svm import ToxicityModel, fit_model
from ledgerloom.llm.sentences import split_sentences
from ledgerloom.llm.words import WordCache, iter_text_slices
from ledgerloom.operators.frames import union_all
from ledgerloom.session import checkpoint

THRESHOLD = 0.5


def _sample_by_label(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> pa.Table:
    """Take a deterministic sample of up to `max_texts` texts and `max_bytes` bytes per label."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    matched_labels = checkpoint(
        doc_labels.dropna().join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    hashed_labels = with_columns(matched_labels, draw="xxhash64(doc_id)")
    sampled_labels = union_all(
        hashed_labels.filter(condition).orderBy("draw").limit(max_texts)
        for condition in ("toxic", "NOT toxic")
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts = checkpoint(
        select_columns(texts, "toxic", "text", draw="xxhash64(draw, text)")
    )
    sizes = select_columns(
        texts, "toxic", "draw", size="coalesce(octet_length(text), 0) + 1"
    )
    sizes = sizes.filter(f"size <= {max_bytes}").groupBy("toxic", "draw").sum("size")
    running_total_expr = "sum(`sum(size)`) OVER (PARTITION BY toxic ORDER BY draw)"
    within_budget = (
        with_columns(sizes, used=running_total_expr)
        .filter(f"used <= {max_bytes}")
        .select("draw")
    )
    return (
        texts.join(F.broadcast(within_budget), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 2500,
    max_bytes: int = 6 << 20,
    max_landmarks: int = 512,
) -> ToxicityModel:
    """Train a model on the documents or sentences labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    The model is fitted to a deterministic, hash-based sample of at most `max_texts` texts and
    `max_bytes` bytes per label. Null labels and ids are ignored, and a text with conflicting labels
    is treated as toxic. If either class is missing, the model returns a constant score: 0.75 if
    there are only toxic examples, otherwise 0.25.
    """
    sample = _sample_by_label(docs, labels, max_texts, max_bytes)
    is_toxic = np.asarray(sample["toxic"], bool)
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel.constant(0.75 if is_toxic.any() else 0.25)
    return fit_model(
        split_sentences(sample["text"].combine_chunks()), is_toxic, max_landmarks
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column: the probability that the text is toxic, based on all its sentences.

    A null or empty text is scored as a single non-toxic sentence. No shuffle is required.
    """

    def predict(texts: pa.Array, cache: WordCache) -> np.ndarray:
        sentences = split_sentences(texts)
        return model.probabilities(sentences, np.asarray(cache(sentences.distinct)))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache(lambda words: pa.array(model.word_scores(words)))
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [predict(texts[rows], cache) for rows in iter_text_slices(texts)]
                )
            )

    stashed = stash_columns(docs, text="text")
    return restore_columns(
        stashed.withColumn("probability", score("text")), score="probability"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving the input columns."""
    scored = score_toxicity(stash_columns(docs, text="text"), model)
    return restore_columns(scored.filter(F.col("score") < threshold))
