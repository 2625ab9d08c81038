"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and landmark words.

Each word is wrapped in boundary markers and represented by its weighted three-character
subsequences. Each skipped character multiplies the weight by the decay factor, so an inserted
letter only weakens a match. The kernel is the cosine similarity of these feature vectors, raised to
a power to favour close matches.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DECAY = 0.7
POWER = 4
# Subsequences that skip more characters than this would have little weight, so they are omitted.
MAX_SKIPPED = 4

_SUBSEQUENCE_LENGTH = 3
_CODE_POINT_BITS = 21
_SUBSEQUENCES_PER_BATCH = 1 << 14
_SUBSEQUENCE_OFFSETS = np.array(
    [
        (0, *rest)
        for rest in combinations(
            range(1, _SUBSEQUENCE_LENGTH + MAX_SKIPPED), _SUBSEQUENCE_LENGTH - 1
        )
    ]
)


def _extract_subsequences(
    code_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, code and L2-normalised weight of each word's distinct subsequences.

    `code_points` has one row per word, so all the words must have the same length.
    """
    positions = (
        np.arange(code_points.shape[1])[:, None, None] + _SUBSEQUENCE_OFFSETS
    ).reshape(-1, _SUBSEQUENCE_LENGTH)
    positions = positions[positions[:, -1] < code_points.shape[1]]
    codes = sum(
        code_points[:, positions[:, n]] << n * _CODE_POINT_BITS
        for n in range(_SUBSEQUENCE_LENGTH)
    )
    sort_order = codes.argsort(axis=1)
    codes = np.take_along_axis(codes, sort_order, axis=1)
    run_starts = np.flatnonzero(np.diff(codes, axis=1, prepend=-1))
    weights = np.add.reduceat(
        (DECAY ** (positions[:, -1] - positions[:, 0]))[sort_order].ravel(), run_starts
    )
    rows = run_starts // len(positions)
    return (
        rows,
        codes.ravel()[run_starts],
        weights / np.sqrt(np.bincount(rows, weights**2))[rows],
    )


def _iter_feature_batches(words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the word indices and subsequence features of each batch of equal-length words."""
    lengths = np.asarray(pc.utf8_length(words)) + 2
    delimited = "".join(pc.binary_join_element_wise("^", words, "$", "").to_pylist())
    code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(np.int64)
    starts = lengths.cumsum() - lengths
    for length in np.unique(lengths[lengths >= _SUBSEQUENCE_LENGTH]):
        word_indices = np.flatnonzero(lengths == length)
        batch_size = max(
            1, _SUBSEQUENCES_PER_BATCH // (length * len(_SUBSEQUENCE_OFFSETS))
        )
        for batch in np.split(
            word_indices, range(batch_size, len(word_indices), batch_size)
        ):
            yield batch, *_extract_subsequences(
                code_points[starts[batch, None] + np.arange(length)]
            )


class LandmarkIndex:
    """An inverted index from subsequences to landmark words, which must be non-empty."""

    def __init__(self, words: pa.Array):
        self.words = words
        entries = [
            (batch[rows], codes, weights)
            for batch, rows, codes, weights in _iter_feature_batches(words)
        ]
        landmark_ids, codes, weights = map(np.concatenate, zip(*entries))
        sort_order = np.argsort(codes, kind="stable")
        self._owners = landmark_ids[sort_order]
        self._weights = weights[sort_order]
        self._codes, self._firsts, self._sizes = np.unique(
            codes[sort_order], True, False, True
        )

    def _kernel_rows(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        num_landmarks = len(self.words)
        for batch, rows, codes, weights in _iter_feature_batches(words):
            entries = self._codes.searchsorted(codes).clip(max=len(self._codes) - 1)
            matches = np.flatnonzero(self._codes[entries] == codes)
            starts = self._firsts[entries[matches]]
            sizes = self._sizes[entries[matches]]
            postings = (starts - sizes.cumsum() + sizes).repeat(sizes) + np.arange(
                sizes.sum()
            )
            flat_indices = (rows[matches] * num_landmarks).repeat(
                sizes
            ) + self._owners.take(postings)
            products = weights[matches].repeat(sizes) * self._weights.take(postings)
            cosines = np.bincount(
                flat_indices, products, len(batch) * num_landmarks
            ).astype(np.float32)
            yield batch, (np.square(cosines) ** (POWER // 2)).reshape(
                len(batch), num_landmarks
            )

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        matrix = np.zeros((len(words), len(self.words)), np.float32)
        for batch, values in self._kernel_rows(words):
            matrix[batch] = values
        return matrix

    def weighted_sums(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Compute `kernel(words) @ weights` without materialising the kernel matrix."""
        sums = np.zeros(len(words))
        for batch, values in self._kernel_rows(words):
            sums[batch] = values @ weights
        return sums

    def whitening(self) -> np.ndarray:
        """Return the Nystroem projection matrix.

        Multiplying `kernel` rows by it gives features whose dot products approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(float)
        )
        return eigenvectors / np.sqrt(
            np.where(eigenvalues > 1e-5 * eigenvalues[-1], eigenvalues, np.inf)
        )
