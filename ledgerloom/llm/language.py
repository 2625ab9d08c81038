"""Language identification with one unigram subword model per language (Kudo, 2018).

All languages share a fixed public vocabulary and differ only in their piece probabilities. A text's
likelihood is the sum over all its segmentations. Pieces never span whitespace, so the likelihood
factorizes over words: training needs only word counts, and each distinct word is scored once.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import to_aliased_columns, select_columns
from ledgerloom.llm.columns import restore_columns, stash_columns
from ledgerloom.llm.lattice import Lattice, Vocabulary
from ledgerloom.llm.words import (
    WordCache,
    normalize_words,
    split_words,
    iter_text_slices,
)
from ledgerloom.session import task_count
from ledgerloom.sources.scratch import staged

UNDETERMINED = "und"

_WORDS_PER_LATTICE = 20_000


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models with `log_probs` of shape (pieces, languages) and one log prior per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def word_scores(self, words: pa.Array) -> pa.Array:
        """Return each word's log-likelihood per language. Empty words score 0 in every language."""
        chunks = (
            words[start:][:_WORDS_PER_LATTICE]
            for start in range(0, len(words), _WORDS_PER_LATTICE)
        )
        lattices = (Lattice(self.vocabulary, chunk) for chunk in chunks)
        scores = np.vstack(
            [lattice.log_likelihoods(self.log_probs) for lattice in lattices]
        )
        scores[np.asarray(pc.equal(words, ""))] = 0
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(self.languages))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in iter_text_slices(texts):
                words = split_words(texts[text_slice])
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(words.distinct)),
                        "word": normalize_words(words.distinct),
                        "uses": np.bincount(words.codes),
                    }
                )


def _count_pieces(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(float)
    for batch in batches:
        for language in batch["lang"].unique():
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            language_idx = model.languages.index(language.as_py())
            counts_by_language[language_idx] += Lattice(
                model.vocabulary, language_batch["word"]
            ).expected_counts(
                model.log_probs[:, language_idx].astype(float),
                np.asarray(language_batch["uses"]),
            )
    for language_idx, counts in counts_by_language.items():
        piece_ids = np.flatnonzero(counts)
        flat_indices = piece_ids * len(model.languages) + language_idx
        yield pa.record_batch({"cell": flat_indices, "uses": counts[piece_ids]})


def _run_em_step(
    model: LanguageModel, word_counts: DataFrame, smoothing: float
) -> LanguageModel:
    """Run one expectation-maximization step. Data collected to the driver is bounded by model size."""
    partial_counts = word_counts.mapInArrow(
        partial(_count_pieces, model=model), "cell bigint, uses double"
    )
    sparse_counts = (
        partial_counts.groupBy("cell")
        .agg(*to_aliased_columns(uses="sum(uses)"))
        .toArrow()
    )
    counts = np.zeros(model.log_probs.shape)
    counts.flat[np.asarray(sparse_counts["cell"])] = np.asarray(sparse_counts["uses"])
    probs = (1 - smoothing) * counts / counts.sum(axis=0) + smoothing / len(counts)
    return replace(model, log_probs=np.log(probs).astype(np.float32))


def train_language_model(
    docs: DataFrame, vocabulary: Vocabulary, steps: int = 2, smoothing: float = 0.01
) -> LanguageModel:
    """Fit piece probabilities on all words of the documents with a non-null `lang`.

    `smoothing` is the probability mass distributed uniformly over all pieces. Words are lowercased
    and stripped of non-letters. Rows are not deduplicated, and a language whose texts contain no
    letters is omitted from the model.
    """
    labeled_docs = select_columns(docs, lang="string(lang)", text="text").dropna()
    word_counts = labeled_docs.mapInArrow(
        _count_words, "lang string, word string, uses bigint"
    )
    word_counts = word_counts.filter("word != ''").repartition(
        task_count(docs.sparkSession), "lang", "word"
    )
    word_counts = staged(
        word_counts.groupBy("lang", "word").agg(*to_aliased_columns(uses="sum(uses)"))
    )
    language_totals = dict(sorted(word_counts.groupBy("lang").sum("uses").collect()))
    uniform_log_probs = np.full(
        (len(vocabulary), len(language_totals)), -np.log(len(vocabulary)), np.float32
    )
    priors = np.array(
        [total / sum(language_totals.values()) for total in language_totals.values()]
    )
    model = LanguageModel(
        vocabulary, list(language_totals), np.log(priors), uniform_log_probs
    )
    for _ in range(steps if language_totals else 0):
        model = _run_em_step(model, word_counts, smoothing)
    return model


def _predict_languages(
    texts: pa.Array, model: LanguageModel, score_cache: WordCache
) -> pa.Array:
    words = split_words(texts)
    scores = np.asarray(score_cache(normalize_words(words.distinct)).flatten(), float)
    text_offsets = words.per_text.cumsum() - words.per_text
    scores_by_language = scores.reshape(-1, len(model.languages)).T.copy()
    log_joint = np.column_stack(
        [np.add.reduceat(row[words.codes], text_offsets) for row in scores_by_language]
    )
    log_joint += model.log_priors
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    has_letters = np.asarray(pc.match_substring_regex(texts, r"\pL").fill_null(False))
    label_indices = np.where(
        has_letters, log_joint.argmax(axis=1), len(model.languages)
    )
    labels = pa.array([*model.languages, UNDETERMINED]).take(label_indices)
    return pa.StructArray.from_arrays(
        [labels, posterior * has_letters], ["language", "score"]
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full text as `lang_pred` and its posterior as `score`.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken alphabetically.
    """
    if not model.languages:
        return restore_columns(
            stash_columns(docs), lang_pred=f"'{UNDETERMINED}'", score="0D"
        )

    @F.arrow_udf("language string, score double")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score_cache = WordCache(model.word_scores)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _predict_languages(texts[text_slice], model, score_cache)
                    for text_slice in iter_text_slices(texts)
                ]
            )

    predictions = stash_columns(docs, text="text").withColumn(
        "guess", predict_udf("text")
    )
    return restore_columns(predictions, lang_pred="guess.language", score="guess.score")
