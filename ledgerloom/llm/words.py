"""Word-level helpers for tasks that receive texts as Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text that a task processes at a time. A longer text is processed whole.
SLICE_BYTES = 4 << 20


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of whole texts, about `SLICE_BYTES` each, to limit memory use."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // SLICE_BYTES, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position in it, given consecutive group sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes)[group_ids]


def to_utf8_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their zero-based offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive offsets."""
    offsets = (np.asarray(offsets) * data.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in reading order; `codes` index `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    @property
    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace. Empty texts and leading or trailing whitespace give empty words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
    encoded = word_lists.flatten().dictionary_encode()
    return Words(
        encoded.dictionary,
        np.asarray(encoded.indices),
        np.asarray(word_lists.value_lengths()),
    )


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and remove digits, punctuation and symbols."""
    return pc.utf8_lower(pc.replace_substring_regex(words, r"[^\pL\pM]+", ""))


class WordCache:
    """Memoizes an expensive per-word function within a memory limit.

    Entries are never evicted: a full cache keeps the words it saw first, which normally include
    the frequent ones.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([""])
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        values = self._values
        if len(encoded.dictionary) > num_cached:
            values = pa.concat_arrays(
                [values, self._compute(encoded.dictionary[num_cached:])]
            )
        if encoded.dictionary.nbytes + values.nbytes <= self._max_bytes:
            self._words, self._values = encoded.dictionary, values
        return values.take(encoded.indices[num_cached:])
