"""Split texts into short sentences of normalised words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ledgerloom.llm.words import normalize_words, expand_group_indices, split_words

# Longer sentences are split every MAX_WORDS words, longer words every MAX_WORD_LENGTH characters.
MAX_WORDS = 16
MAX_WORD_LENGTH = 48

# Four or more single letters in a row, as in "i d i o t".
_SPACED_LETTERS_PATTERN = r"(^|\s)((?:\pL ){3,}\pL)([^\pL]|$)"


class Sentences(NamedTuple):
    """Dictionary-encoded words in reading order, with sentence and text boundaries.

    `codes` indexes into `distinct`. Every text has at least one sentence.
    """

    distinct: pa.Array
    codes: np.ndarray
    first_words: np.ndarray
    first_sentences: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each sentence."""
        return np.diff(self.first_words, append=len(self.codes))

    @property
    def per_text(self) -> np.ndarray:
        """The number of sentences in each text."""
        return np.diff(self.first_sentences, append=len(self.first_words))

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which has one value per distinct word, over each sentence."""
        return np.add.reduceat(word_values[self.codes], self.first_words)


def _normalize_word_spacing(texts: pa.Array) -> pa.Array:
    """Join space-separated letters into words, and split very long runs of characters."""

    def join_spaced_letters(text: str) -> str:
        return regex.sub(
            _SPACED_LETTERS_PATTERN,
            lambda match: match[1] + match[2].replace(" ", "") + match[3],
            text,
        )

    has_spaced_letters = pc.match_substring_regex(
        texts, _SPACED_LETTERS_PATTERN
    ).fill_null(False)
    replacements = pa.array(
        map(join_spaced_letters, texts.filter(has_spaced_letters).to_pylist()),
        texts.type,
    )
    texts = pc.replace_with_mask(texts, has_spaced_letters, replacements)
    return pc.replace_substring_regex(texts, rf"\S{{{MAX_WORD_LENGTH}}}", r"\0 ")


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences at `.`, `?` and `!`, and normalise words to lowercase letters."""
    words = split_words(_normalize_word_spacing(texts))
    is_sentence_end = np.asarray(
        pc.match_substring_regex(words.distinct, r"[.!?]\pP*$")
    )[words.codes]
    text_ends = words.per_text.cumsum()
    is_sentence_end[text_ends - 1] = True
    _, positions = expand_group_indices(
        np.diff(np.flatnonzero(is_sentence_end), prepend=-1)
    )
    first_words = np.flatnonzero(positions % MAX_WORDS == 0)
    normalized = normalize_words(words.distinct).dictionary_encode()
    return Sentences(
        normalized.dictionary,
        np.asarray(normalized.indices)[words.codes],
        first_words,
        first_words.searchsorted(text_ends - words.per_text),
    )
