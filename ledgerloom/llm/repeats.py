"""Exact substring deduplication (Lee et al., 2022) by merging sharded Burrows-Wheeler transforms.

Sorting the suffixes of the whole corpus would need a shuffle for every merge pass. Only identical
windows have to be co-located, though, so suffixes are sorted per bucket:

1. Split texts into pieces by anchor (see `anchors`). Only the anchor hashes are shuffled; a piece
   with a unique anchor cannot contain a duplicate and is filtered out. Identical pieces that a task
   holds at the same time are deduplicated map-side, so only the earliest is shuffled.
2. Partition the remaining pieces by anchor into buckets of bounded size, and each bucket into
   shards by document. Skewed anchors that would overflow a bucket are handled first: their pieces
   are deduplicated, keeping the earliest, and re-keyed on progressively longer context.
3. Build a Burrows-Wheeler transform (BWT) per shard. Its symbols are multi-byte words, aligned to
   the anchor so that identical windows are split the same way. This reduces the number of suffixes
   and merge passes.
4. Merge each bucket's BWTs by interleave refinement, which yields the common prefixes and hence the
   repeated intervals. Windows in the same interval are identical if the few bytes outside their
   whole symbols also match; all but the earliest are duplicates.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import with_columns, to_aliased_columns, select_columns
from ledgerloom.llm.anchors import (
    MAX_WINDOW,
    anchor_width,
    split_into_pieces,
    find_first_occurrences,
)
from ledgerloom.llm.columns import restore_columns, stash_columns
from ledgerloom.llm.shards import (
    RUNS_SCHEMA,
    SHARD_SCHEMA,
    merge_bucket,
    build_bwt_shard,
)
from ledgerloom.llm.words import iter_text_slices, to_utf8_buffer
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import broadcast_or_salted_join
from ledgerloom.session import checkpoint, task_count
from ledgerloom.sources.scratch import staged

MIN_BYTES = 100

# Documents are ordered by id (nulls last), with a hash of the text as the tiebreaker.
_SORT_KEYS = {"doc": f"coalesce(bigint(doc_id), {(1 << 63) - 1})", "tie": "hash(text)"}
_ANCHORS_SCHEMA = (
    "doc bigint, tie int, start int, windows int, anchor_at int, anchor bigint,"
    " seen_twice boolean, copied boolean"
)


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's anchor, salting all but the first occurrence within a batch slice.

    A piece is marked `copied` if its bytes occur earlier in the slice. Texts must be sorted.
    """
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            data, offsets = to_utf8_buffer(batch["text"][row_slice])
            pieces = split_into_pieces(data, offsets, window)
            result = batch[row_slice].select(list(_SORT_KEYS)).take(pieces.text)
            _, first_indices, inverse, counts = np.unique_all(pieces.anchor)
            anchors = pieces.anchor ^ (
                np.asarray(result["doc"]) << 32 | pieces.start + 1
            )
            anchors[first_indices] = pieces.anchor[first_indices]
            for name in ("start", "windows", "anchor_at"):
                result = result.append_column(
                    name, pa.array(getattr(pieces, name), pa.int32())
                )
            seen_twice = counts[inverse] > 1
            is_copy = np.zeros(len(anchors), bool)
            candidates = np.flatnonzero(seen_twice)
            starts = offsets[pieces.text] + pieces.start
            lengths = pieces.windows + window - 1
            originals = candidates[
                find_first_occurrences(data, starts[candidates], lengths[candidates])
            ]
            for key_column in map(
                np.asarray, result.select([*_SORT_KEYS, "start"]).columns
            ):
                is_copy[candidates] |= key_column[candidates] != key_column[originals]
            result = result.append_column("anchor", pa.array(anchors))
            result = result.append_column("seen_twice", pa.array(seen_twice))
            yield result.append_column("copied", pa.array(is_copy))


def _find_candidates(texts: DataFrame, window: int) -> DataFrame:
    """Collect pieces with a non-unique anchor into `candidates`, for each document that has any."""
    # Sort so that a retried task produces the same slices, and therefore the same salted anchors.
    anchors = texts.sortWithinPartitions(*_SORT_KEYS)
    anchors = anchors.mapInArrow(
        partial(_extract_anchors, window=window), _ANCHORS_SCHEMA
    )
    anchor_counts = with_columns(anchors, uses="count(*) OVER (PARTITION BY anchor)")
    by_document = (
        anchor_counts.filter("seen_twice OR uses > 1")
        .repartition(*_SORT_KEYS)
        .groupBy(*_SORT_KEYS)
    )
    agg_exprs = to_aliased_columns(
        candidates="collect_set(struct(start, windows, anchor_at, copied))"
    )
    return staged(by_document.agg(*agg_exprs))


def _split_by_anchor_offset(pieces: DataFrame, window: int, stride: int) -> DataFrame:
    """Split pieces by the anchor's offset within each window, in ranges of `stride` offsets.

    All windows with an anchor offset from `low` to `high` share a substring around the anchor,
    which is hashed into `key`. With a stride of 1, that substring is the whole window.
    """
    last_start = f"length(bytes) - {window}"
    offset_bins = f"sequence(int((anchor_at - ({last_start})) div {stride}), int(anchor_at div {stride}))"
    df = with_columns(
        with_columns(pieces, class_=f"explode({offset_bins})"), low=f"class_ * {stride}"
    )
    df = with_columns(
        df, high=f"least(low + {stride - 1}, {window - anchor_width(window)})"
    )
    return select_columns(
        with_columns(df, skip="greatest(anchor_at - high, 0)"),
        *_SORT_KEYS,
        key=f"xxhash64(low, substr(bytes, anchor_at - low + 1, {window} - high + low))",
        start="start + skip",
        anchor_at="anchor_at - skip",
        bytes=f"substr(bytes, skip + 1, least({last_start}, anchor_at - low) - skip + {window})",
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    by_content = pieces.groupBy("key", "anchor_at", "bytes")
    earliest = by_content.agg(*to_aliased_columns(first="min(struct(doc, tie, start))"))
    return earliest.select("key", "anchor_at", "bytes", "first.*")


def _split_skewed_keys(pieces: DataFrame, window: int, max_group: int) -> DataFrame:
    """Re-key pieces until no key has more than `max_group`; identical windows still share a key."""
    stride = 1 << (window - anchor_width(window)).bit_length()
    unskewed_dfs = []
    pieces = staged(_split_by_anchor_offset(pieces, window, stride))
    while True:
        skewed_keys = checkpoint(
            pieces.groupBy("key").count().filter(f"count > {max_group}")
        )
        if not (num_skewed := skewed_keys.count()):
            return union_all([*unskewed_dfs, pieces])
        joined = broadcast_or_salted_join(
            pieces, skewed_keys, num_skewed, "key", spread_by="doc, start", how="left"
        )
        unskewed_dfs.append(joined.filter("count IS NULL").drop("count"))
        deduplicated = _deduplicate_pieces(joined.filter("count IS NOT NULL"))
        stride = max(stride // 8, 1)
        pieces = staged(
            _deduplicate_pieces(_split_by_anchor_offset(deduplicated, window, stride))
        )


def _find_original_runs(
    pieces: DataFrame, window: int, bucket_bytes: int, shards: int
) -> DataFrame:
    """Return each document's `originals`: runs of candidate windows with no earlier occurrence."""
    total_bytes = (
        pieces.agg(*to_aliased_columns(size="sum(length(bytes))")).first().size or 1
    )
    num_buckets = math.ceil(total_bytes / bucket_bytes)
    num_partitions = task_count(pieces.sparkSession, rows=total_bytes / window)
    bucketed = with_columns(
        pieces, bucket=f"pmod(key, {num_buckets})", shard=f"pmod(hash(doc), {shards})"
    )
    by_shard = (
        bucketed.drop("key")
        .repartition(num_partitions, "bucket", "shard")
        .groupBy("bucket", "shard")
    )
    bwt_shards = staged(
        by_shard.applyInArrow(
            lambda table: build_bwt_shard(table, window), SHARD_SCHEMA
        )
    )
    by_bucket = bwt_shards.repartition(num_partitions, "bucket").groupBy("bucket")
    runs = by_bucket.applyInArrow(
        lambda table: merge_bucket(table, window), RUNS_SCHEMA
    )
    by_document = runs.repartition(*_SORT_KEYS).groupBy(*_SORT_KEYS)
    return by_document.agg(
        *to_aliased_columns(originals="collect_list(struct(start, windows))")
    )


def _flatten_run_bounds(
    runs: pa.Array, row_stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of runs into start and end arrays, offset by `row_stride` per row."""
    flat_runs = runs.flatten()
    starts = (
        np.asarray(flat_runs.field("start"))
        + np.asarray(runs.value_parent_indices()) * row_stride
    )
    return starts, starts + np.asarray(flat_runs.field("windows"))


def _compute_repeated_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the maximal byte spans covered by candidate windows that are not originals.

    A run of duplicates starts where a candidate run starts or an original run ends, and ends where
    a candidate run ends or an original run starts.
    """
    row_stride = 1 << 32
    for batch in batches:
        # Duplicate rows can list a piece twice if only one of their tasks marked it as copied.
        candidate_starts, candidate_ends = map(
            np.unique, _flatten_run_bounds(batch["candidates"], row_stride)
        )
        original_starts, original_ends = _flatten_run_bounds(
            batch["originals"], row_stride
        )
        starts, ends = np.sort(np.append(candidate_starts, original_ends)), np.sort(
            np.append(candidate_ends, original_starts)
        )
        starts, ends = starts[starts < ends], ends[starts < ends] + window - 1
        overlaps = np.flatnonzero(starts[1:] <= ends[:-1])
        starts, ends = np.delete(starts, overlaps + 1), np.delete(ends, overlaps)
        bounds = [
            (positions % row_stride).astype(np.int32) for positions in (starts, ends)
        ]
        offsets = starts.searchsorted(np.arange(len(batch) + 1) * row_stride).astype(
            np.int32
        )
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        spans = pa.ListArray.from_arrays(offsets, spans)
        yield batch.select(list(_SORT_KEYS)).append_column("removed", spans)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_bytes: int = 1 << 19,
    shards: int = 4,
    max_group: int = 4096,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also starts earlier.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same document.
    Substrings never cross document boundaries and are matched against the original input. Adds
    `removed`, the maximal spans (`start`, `end`) of duplicate bytes in the UTF-8 text, and `kept`,
    the remaining bytes. `kept` is binary because a span may end inside a multi-byte character. The
    other parameters only tune performance and never change the result.

    Null text is treated as empty. Null ids sort last, and ties on id are broken by a hash of the
    text. Rows with the same id and text are treated as one document and get the same result.
    """
    if not 2 <= min_bytes <= MAX_WINDOW or max_group < 1:
        raise ValueError(
            f"min_bytes must be from 2 to {MAX_WINDOW}, and max_group positive"
        )
    join_keys = list(_SORT_KEYS)
    text_bytes = "binary(coalesce(text, ''))"
    texts = select_columns(docs, **_SORT_KEYS, text=text_bytes).filter(
        f"length(text) >= {min_bytes}"
    )
    candidates = _find_candidates(texts, min_bytes)
    pieces = texts.join(candidates, join_keys).selectExpr(
        *join_keys, "text", "inline(candidates)"
    )
    pieces = pieces.filter("NOT copied")
    pieces = with_columns(
        pieces, bytes=f"substr(text, start + 1, windows + {min_bytes - 1})"
    )
    pieces = _split_skewed_keys(pieces.drop("text", "copied"), min_bytes, max_group)
    runs = candidates.join(
        _find_original_runs(pieces, min_bytes, bucket_bytes, shards), join_keys, "left"
    )
    schema = "doc bigint, tie int, removed array<struct<start: int, end: int>>"
    spans = staged(
        runs.mapInArrow(partial(_compute_repeated_spans, window=min_bytes), schema)
    )

    df = stash_columns(docs, **_SORT_KEYS, bytes=text_bytes).join(
        spans, join_keys, "left"
    )
    df = with_columns(df, removed="coalesce(removed, array())")
    kept_bounds = (
        "array_prepend(removed.end, 0), array_append(removed.start, length(bytes))"
    )
    kept_segments = f"zip_with({kept_bounds}, (low, high) -> string(substr(bytes, low + 1, high - low)))"
    return restore_columns(
        df, removed="removed", kept=f"binary(concat_ws('', {kept_segments}))"
    )
