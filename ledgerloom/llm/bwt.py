"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them without re-sorting.

Symbols are unsigned integers of any width. Every string ends in a unique end marker that sorts
before all symbols, so no common prefix extends past the end of a string. Each row of a BWT
represents one suffix, and rows are in lexicographic order.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_END_MARKER = 0


class BurrowsWheelerTransform(NamedTuple):
    """The symbol preceding each suffix, and the row indices of full strings, which have none."""

    preceding: np.ndarray
    whole_rows: np.ndarray


def _is_singleton_block(is_block_start: np.ndarray) -> np.ndarray:
    return is_block_start & np.append(is_block_start[1:], True)


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by generalized prefix doubling, re-sorting only tied suffixes."""
    size = len(symbols)
    rank_bits = size.bit_length()
    ranks = symbols.astype(np.int64)
    suffix_array = np.arange(size)
    tied_positions = np.arange(size)
    depth = 1
    while len(tied_positions):
        suffixes, keys = suffix_array[tied_positions], 0
        for step in range(63 // rank_bits):
            keys = keys << rank_bits | ranks.take(suffixes + step * depth, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[tied_positions] = suffixes = suffixes[sort_order]
        is_block_start = np.diff(keys[sort_order], prepend=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(tied_positions * is_block_start)
        tied_positions = tied_positions[~_is_singleton_block(is_block_start)]
        depth = depth * (63 // rank_bits)
    return suffix_array


def transform(data: np.ndarray, offsets: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of the strings in `data`, delimited by consecutive `offsets`."""
    num_strings, (alphabet, codes) = len(offsets) - 1, np.unique_inverse(data)
    symbols = np.insert(codes + num_strings, offsets[1:], np.arange(num_strings))
    preceding = symbols[_build_suffix_array(symbols) - 1] - num_strings
    return BurrowsWheelerTransform(
        alphabet.take(preceding, mode="clip"), np.flatnonzero(preceding < 0)
    )


class BwtMerge:
    """Merge the suffixes of several BWTs into one sorted order (Holt and McMillan, 2014).

    Rows are numbered consecutively across all shards. `interleave` lists them in merged order,
    sorted by their first `depth` symbols. `common` is the longest common prefix (LCP) array: the
    length of the prefix each row shares with the previous one, capped at `depth`.
    """

    def __init__(self, shards: Sequence[BurrowsWheelerTransform], depth: int):
        self.depth = depth
        alphabet, codes = np.unique_inverse(
            np.concatenate([shard.preceding for shard in shards])
        )
        self._alphabet = alphabet
        self._preceding = (codes + 1).astype(np.min_scalar_type(len(alphabet)))
        self._extended = np.empty(len(self._preceding), np.intp)
        first_symbols, offset = [], 0
        for shard in shards:
            symbols = self._preceding[offset : offset + len(shard.preceding)]
            symbols[shard.whole_rows] = _END_MARKER
            sort_order = np.argsort(symbols, kind="stable")
            # Last-to-first (LF) mapping: the row of the suffix that is one symbol longer.
            self._extended[offset + sort_order] = offset + np.arange(len(symbols))
            first_symbols.append(symbols[sort_order])
            offset += len(symbols)
        first_symbols = np.concatenate(first_symbols)
        self._end_rows = np.flatnonzero(first_symbols == _END_MARKER)
        self.interleave = np.argsort(first_symbols, kind="stable")
        first_symbols = first_symbols[self.interleave]
        is_block_start = (np.diff(first_symbols, prepend=_END_MARKER) != 0) | (
            first_symbols == _END_MARKER
        )
        self.common = np.where(is_block_start, 0, depth).astype(np.int32)
        self._refine(is_block_start)

    def _refine(self, is_block_start: np.ndarray) -> None:
        """Refine the merged order by one symbol per pass, stably sorting on the preceding symbol.

        A block is a run of rows whose prefixes are equal so far. The pass that first splits two
        adjacent rows gives their LCP length. Rows in singleton blocks are in their final position
        and are skipped in later passes (Egidi and Manzini, 2017).
        """
        positions = np.arange(len(self.interleave))
        rows = self.interleave
        is_active = np.ones(len(rows), bool)
        for lcp_length in range(1, self.depth):
            is_singleton = _is_singleton_block(is_block_start)
            self.interleave[positions[is_singleton]] = resolved_rows = rows[
                is_singleton
            ]
            if len(resolved_rows) == len(rows):
                return
            is_active[resolved_rows] = False
            lf_rows = self._extended.take(rows)
            active_idx = np.flatnonzero(is_active.take(lf_rows))
            sorted_idx = active_idx.take(
                np.argsort(self._preceding.take(rows).take(active_idx), kind="stable")
            )
            block_ids = np.cumsum(is_block_start, dtype=np.int32).take(sorted_idx)
            rows = lf_rows.take(sorted_idx)
            positions = positions[~is_singleton]
            is_block_start = is_block_start[~is_singleton]
            new_boundaries = (
                np.flatnonzero((block_ids[1:] != block_ids[:-1]) & ~is_block_start[1:])
                + 1
            )
            is_block_start[new_boundaries] = True
            self.common[positions[new_boundaries]] = lcp_length
        self.interleave[positions] = rows

    def invert(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated strings, given their `lengths`, and each position's suffix row."""
        codes, suffix_rows = np.empty((2, lengths.sum()), np.intp)
        rows = self._end_rows
        positions = lengths.cumsum()
        remaining = lengths
        while (is_active := remaining > 0).any():
            rows = rows[is_active]
            positions = positions[is_active] - 1
            remaining = remaining[is_active] - 1
            codes[positions] = self._preceding[rows]
            suffix_rows[positions] = rows = self._extended[rows]
        return self._alphabet[codes - 1], suffix_rows

    def repeated_intervals(self) -> np.ndarray:
        """Return each row's LCP interval id, or -1 if no other row shares its first `depth` symbols."""
        is_block_start = self.common < self.depth
        interval_ids = np.empty(len(is_block_start), np.int64)
        interval_ids[self.interleave] = np.where(
            _is_singleton_block(is_block_start), -1, is_block_start.cumsum()
        )
        return interval_ids
