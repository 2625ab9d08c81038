"""Executor-side steps of `repeats`: build Burrows-Wheeler (BWT) shards and merge them by bucket."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.anchors import anchor_width
from ledgerloom.llm.bwt import BwtMerge, BurrowsWheelerTransform, transform
from ledgerloom.llm.words import expand_group_indices, to_utf8_buffer

SHARD_SCHEMA = (
    "bucket bigint, preceding binary, whole_rows array<bigint>,"
    " pieces array<struct<doc: bigint, tie: int, start: int, windows: int, padding: int>>"
)
RUNS_SCHEMA = "doc bigint, tie int, start int, windows int"


def _symbol_bytes(window: int) -> int:
    return min(anchor_width(window), 8)


def build_bwt_shard(pieces: pa.Table, window: int) -> pa.Table:
    """Compute the BWT of `pieces` and return it as a single `SHARD_SCHEMA` row.

    Each piece is padded to a whole number of symbols, with its anchor on a symbol boundary.
    """
    data, offsets = to_utf8_buffer(pieces["bytes"].combine_chunks())
    width = _symbol_bytes(window)
    lengths = np.diff(offsets)
    left_pad = -np.asarray(pieces["anchor_at"]) % width
    right_pad = -(left_pad + lengths) % width
    padded = np.insert(
        data, offsets.repeat(np.append(left_pad, 0) + np.append(0, right_pad)), 0
    )
    ends = np.cumsum(left_pad + lengths + right_pad) // width
    shard = transform(padded.view(f"<u{width}"), np.append(0, ends))

    metadata = pieces.select(["doc", "tie", "start"])
    for name, values in (("windows", lengths - window + 1), ("padding", left_pad)):
        metadata = metadata.append_column(name, pa.array(values, pa.int32()))
    metadata = metadata.to_struct_array().combine_chunks()
    return pa.table(
        {
            "bucket": pieces["bucket"][:1],
            "preceding": [shard.preceding.tobytes()],
            "whole_rows": [shard.whole_rows],
            "pieces": pa.ListArray.from_arrays([0, len(metadata)], metadata),
        }
    )


def _merge_shards(
    shards: pa.Table, lengths: np.ndarray, width: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated padded pieces and each suffix's repeated interval (-1 if none)."""
    transforms = [
        BurrowsWheelerTransform(
            np.frombuffer(symbols.as_buffer(), f"<u{width}"),
            np.asarray(whole_rows.values),
        )
        for symbols, whole_rows in zip(shards["preceding"], shards["whole_rows"])
    ]
    merge = BwtMerge(transforms, depth)
    symbols, rows = merge.invert(lengths)
    return symbols.view(np.uint8), merge.repeated_intervals()[rows]


def _is_original(
    starts: np.ndarray,
    data: np.ndarray,
    intervals: np.ndarray,
    window: int,
    width: int,
    depth: int,
) -> np.ndarray:
    """Flag the first occurrence of each distinct window. `starts` must be in corpus order."""
    prefix_lengths = -starts % width
    interval_ids = intervals[(starts + prefix_lengths) // width]
    candidates = np.flatnonzero(interval_ids >= 0)
    starts = starts[candidates]
    prefix_lengths = prefix_lengths[candidates]
    keys = interval_ids[candidates] * width + prefix_lengths
    for i in range(window - depth * width):
        if keys.max(initial=0) >> 55:
            keys = np.unique_inverse(keys).inverse_indices
        keys = (
            keys << 8
            | data[starts + np.where(i < prefix_lengths, i, i + depth * width)]
        )
    is_first = interval_ids < 0
    is_first[candidates[np.unique(keys, return_index=True)[1]]] = True
    return is_first


def merge_bucket(shards: pa.Table, window: int) -> pa.Table:
    """Merge a bucket's shards and return runs of first-occurrence windows as `RUNS_SCHEMA` rows."""
    pieces = pa.Table.from_struct_array(pc.list_flatten(shards["pieces"]))
    doc, tie, start, windows, padding = map(np.asarray, pieces.columns)
    width = _symbol_bytes(window)
    # A window contains at least this many whole symbols, regardless of its alignment.
    depth = (window - width + 1) // width
    lengths = -(-(padding + windows + window - 1) // width)
    data, intervals = _merge_shards(shards, lengths, width, depth)

    corpus_order = np.lexsort((start, tie, doc))
    ranks, offsets = expand_group_indices(windows[corpus_order])
    piece_ids = corpus_order[ranks]
    starts = ((lengths.cumsum() - lengths) * width + padding)[piece_ids] + offsets
    is_first = _is_original(starts, data, intervals, window, width, depth)

    piece_ids = piece_ids[is_first]
    offsets = offsets[is_first]
    run_starts = np.flatnonzero(np.diff(starts[is_first], prepend=-2) != 1)
    runs = pieces.select(["doc", "tie"]).take(piece_ids[run_starts])
    runs = runs.append_column(
        "start",
        pa.array(start[piece_ids[run_starts]] + offsets[run_starts], pa.int32()),
    )
    return runs.append_column(
        "windows", pa.array(np.diff(run_starts, append=len(piece_ids)), pa.int32())
    )
