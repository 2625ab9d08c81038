"""Find toxic keywords, used to derive sentence-level labels from text-level labels.

A toxic keyword is common in toxic texts and almost absent from clean ones. When there are too few
examples to evaluate individual words, their stems (prefixes) are evaluated instead.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.sentences import Sentences
from ledgerloom.llm.words import expand_group_indices

_STEM_LENGTHS = (8, 7, 6, 5, 4)
# Minimum ratio of a keyword's occurrences in toxic texts to those in clean texts. It is scaled up
# when toxic texts account for more than a fifth of all words.
_MIN_ODDS = 5
# Texts are counted in this many partitions to limit memory use.
_PARTS = 8


def _compute_text_weights(text_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Weight each text by its inverse near-duplicate count, estimated from word trigram counts."""
    trigrams = sum(
        np.roll(codes, shift).astype(np.int64) << 21 * shift for shift in range(3)
    )
    _, trigram_ids, counts = np.unique(
        trigrams, return_inverse=True, return_counts=True
    )
    counts_by_text = np.split(
        counts[trigram_ids], np.flatnonzero(np.diff(text_ids)) + 1
    )
    return 1 / np.array([np.median(text_counts) for text_counts in counts_by_text])


def _compute_stem_ids(words: pa.Array) -> np.ndarray:
    """Return stem ids with one column per word, longest stem first; row 0 is the word's own id."""
    terminated = pc.binary_join_element_wise(words, "$", "")
    prefixes = (
        pc.utf8_slice_codeunits(terminated, 0, length) for length in _STEM_LENGTHS
    )
    stems = pa.concat_arrays([terminated, *prefixes])
    return np.asarray(stems.dictionary_encode().indices, np.int64).reshape(
        -1, len(words)
    )


def find_toxic_keywords(sentences: Sentences, labels: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the distinct words that are toxic keywords.

    First select the words that occur in significantly more toxic texts than expected by chance,
    correcting for vocabulary size. Then greedily add stems for as long as one of them covers
    several toxic texts that still have too few keywords.
    """
    word_text_ids = np.repeat(
        expand_group_indices(sentences.per_text)[0], sentences.lengths
    )
    weights = _compute_text_weights(word_text_ids, sentences.codes)
    word_stems = _compute_stem_ids(sentences.distinct)
    num_stems = word_stems.max() + 1
    in_toxic_text = labels[word_text_ids]

    def count_stems_per_text(word_mask: np.ndarray) -> np.ndarray:
        results = []
        for partition in range(_PARTS):
            partition_mask = word_mask & (word_text_ids % _PARTS == partition)
            keys = (
                word_text_ids[partition_mask] * num_stems
                + word_stems[:, sentences.codes[partition_mask]]
            )
            pairs, counts = np.unique(keys, return_counts=True)
            results.append(np.array([*np.divmod(pairs, num_stems), counts], np.int32))
        return np.hstack(results)

    text_ids, stem_ids, counts = count_stems_per_text(~in_toxic_text)
    clean_doc_freq = np.bincount(stem_ids, weights[text_ids], num_stems)
    clean_term_freq = np.bincount(stem_ids, weights[text_ids] * counts, num_stems)
    text_ids, stem_ids, counts = count_stems_per_text(in_toxic_text)
    toxic_doc_freq = np.bincount(stem_ids, weights[text_ids], num_stems)
    base_rate = np.average(in_toxic_text, weights=weights[word_text_ids])
    precision = (toxic_doc_freq / (toxic_doc_freq + clean_doc_freq)).clip(
        1e-9, 1 - 1e-9
    )
    log_likelihood_ratio = toxic_doc_freq * np.log(
        precision / base_rate
    ) + clean_doc_freq * np.log((1 - precision) / (1 - base_rate))
    toxic_term_freq = np.bincount(stem_ids, weights[text_ids] * counts, num_stems)
    is_discriminative = toxic_term_freq > _MIN_ODDS * clean_term_freq * max(
        1, 4 * base_rate / (1 - base_rate)
    )

    vocab_size = len(sentences.distinct)
    is_selected = (
        is_discriminative
        & (log_likelihood_ratio > np.log(vocab_size))
        & (np.arange(num_stems) < vocab_size)
    )
    # Down-weight long texts, which contain many rare stems by chance.
    lengths = np.bincount(word_text_ids)
    residual_weights = weights * np.sqrt(np.minimum(lengths.mean() / lengths, 1))
    residual_weights /= 4.0 ** np.bincount(
        text_ids[is_selected[stem_ids]], minlength=len(labels)
    ).clip(max=9)
    is_candidate = is_discriminative & ~is_selected
    while (remaining := is_candidate[stem_ids]).any():
        text_ids, stem_ids, counts = (
            text_ids[remaining],
            stem_ids[remaining],
            counts[remaining],
        )
        gains = (
            np.bincount(
                stem_ids, residual_weights[text_ids] * np.sqrt(counts), num_stems
            )
            * precision
        )
        best_stem = gains.argmax()
        if gains[best_stem] > 1.5 or not is_selected.any():
            is_selected[best_stem] = True
            residual_weights[text_ids[stem_ids == best_stem]] /= 4
        is_candidate = (gains > 1.5) & ~is_selected
    return is_selected[word_stems].any(axis=0) & np.asarray(
        pc.not_equal(sentences.distinct, "")
    )
