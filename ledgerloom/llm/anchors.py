"""Winnowing (Schleimer et al., 2003): split texts into pieces so identical windows share a key.

A window's anchor (fingerprint) is its k-gram with the minimum hash, taking the leftmost on a tie. It
depends only on the window's bytes, so identical windows have the same anchor at the same offset. A
piece is a run of consecutive windows that share the same occurrence of an anchor.
"""

from typing import NamedTuple

import numpy as np

from ledgerloom.llm.words import expand_group_indices

_POSITION_BITS = np.uint64(20)
_WINDOWS_PER_BATCH = 1 << 15
MAX_WINDOW = (1 << int(_POSITION_BITS)) - _WINDOWS_PER_BATCH

_RANDOM_TABLE = np.random.default_rng(0).integers(0, 1 << 64, 256 + 32, dtype=np.uint64)
_BYTE_HASHES = _RANDOM_TABLE[:256]
_MULTIPLIERS = _RANDOM_TABLE[256:] | np.uint64(1)


class Pieces(NamedTuple):
    """Parallel arrays of each piece's text index, start offset, window count, anchor offset and anchor hash."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor_at: np.ndarray
    anchor: np.ndarray


def anchor_width(window: int) -> int:
    """Return the k-gram width, up to a third of the window: long enough to be rare, short enough to be shared."""
    return 1 << max(window // 3, 1).bit_length() - 1


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    hashes = _BYTE_HASHES.take(data)
    for power, multiplier in enumerate(_MULTIPLIERS[: width.bit_length() - 1]):
        hashes = hashes[: -(1 << power)] * multiplier + hashes[1 << power :]
    return hashes


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    current_span = 1
    while step := min(current_span, span - current_span):
        values = np.minimum(values[:-step], values[step:])
        current_span = current_span + step
    return values


def _find_anchor_runs(data: np.ndarray, window: int) -> list[np.ndarray]:
    """Return the first window index, anchor position and anchor hash of each run in a byte stream."""
    width, batch_results = anchor_width(window), []
    for batch_start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        hashes = _rolling_hashes(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window - 1], width
        )
        packed_keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        min_keys = _sliding_minimum(packed_keys, window - width + 1)
        run_starts = np.append(0, np.flatnonzero(min_keys[1:] != min_keys[:-1]) + 1)
        anchor_positions = (
            min_keys[run_starts] % (np.uint64(1) << _POSITION_BITS)
        ).astype(np.int64)
        batch_results.append(
            (
                batch_start + run_starts,
                batch_start + anchor_positions,
                hashes[anchor_positions].view(np.int64),
            )
        )
    run_starts, anchor_positions, hashes = map(np.concatenate, zip(*batch_results))
    return [
        column[np.diff(anchor_positions, prepend=-1) != 0]
        for column in (run_starts, anchor_positions, hashes)
    ]


def split_into_pieces(data: np.ndarray, offsets: np.ndarray, window: int) -> Pieces:
    """Split the texts delimited by `offsets` into pieces. Each text must be at least one window long."""
    run_starts, anchor_positions, hashes = _find_anchor_runs(data, window)
    text_starts = offsets[:-1]
    window_limits = offsets[1:] - window + 1
    first_runs = run_starts.searchsorted(text_starts, side="right") - 1
    text_idx, run_offset = expand_group_indices(
        run_starts.searchsorted(window_limits) - first_runs
    )
    run_idx = first_runs[text_idx] + run_offset
    starts = np.maximum(run_starts[run_idx], text_starts[text_idx])
    ends = np.minimum(
        np.append(run_starts, len(data))[run_idx + 1], window_limits[text_idx]
    )
    return Pieces(
        text_idx,
        starts - text_starts[text_idx],
        ends - starts,
        anchor_positions[run_idx] - starts,
        hashes[run_idx],
    )


def find_first_occurrences(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """For each given span of `data`, return the index of the first span with identical bytes."""
    data_bytes, seen = data.tobytes(), {}
    spans = enumerate(zip(starts.tolist(), (starts + lengths).tolist()))
    return np.array(
        [seen.setdefault(data_bytes[start:end], i) for i, (start, end) in spans],
        np.intp,
    )
