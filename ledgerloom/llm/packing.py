"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

A 5,000-token document is split into sequences of 4,096, 512, 256, 128 and 8 tokens. Sequences are
bucketed by length and each batch is drawn from one bucket, so no padding is needed and no sequence
crosses a document boundary.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import (
    with_columns,
    lookup,
    to_aliased_columns,
    select_columns,
)
from ledgerloom.llm.tokens import DocumentEncoder
from ledgerloom.llm.words import to_binary_array
from ledgerloom.operators.joins import broadcast_or_salted_join
from ledgerloom.session import checkpoint
from ledgerloom.sources.scratch import staged

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, place_in_run bigint"


def decompose_lengths(
    sizes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's document index and log2 length, longest first within each document."""
    exponents = np.arange(max_length.bit_length())[::-1]
    counts = sizes[:, None] >> exponents
    counts[:, 1:] &= 1
    doc_indices, exponent_indices = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(exponents)
    )
    return doc_indices, exponents[exponent_indices]


def _cut(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, max_length: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize and chunk a partition's documents. Chunks of equal length form a run, indexed from 0."""
    run_sizes = np.zeros(max_length.bit_length(), np.int64)
    for doc_ids, token_ids, doc_lengths in encoder.encode(batches):
        doc_indices, exponents = decompose_lengths(doc_lengths, max_length)
        offsets = np.append(0, np.cumsum(1 << exponents))
        index_in_run = np.empty(len(doc_indices), np.int64)
        for exponent, count in enumerate(np.bincount(exponents)):
            index_in_run[exponents == exponent] = run_sizes[exponent] + np.arange(count)
            run_sizes[exponent] += count
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": offsets[:-1]
                - (doc_lengths.cumsum() - doc_lengths)[doc_indices],
                "length": 1 << exponents,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": to_binary_array(token_ids, offsets),
                "place_in_run": index_in_run,
            }
        )


def _assign_global_positions(chunks: DataFrame) -> DataFrame:
    """Index chunks globally without sorting them, offsetting each run by the sizes of earlier runs."""
    runs = checkpoint(
        chunks.groupBy("length", "run").agg(*to_aliased_columns(size="count(*)"))
    )
    buckets = runs.groupBy("length").agg(
        *to_aliased_columns(size="sum(size)", runs="count(*)")
    )
    buckets = sorted(buckets.collect(), reverse=True)
    bucket_offsets = accumulate((bucket.size for bucket in buckets), initial=0)
    first_id_by_length = dict(
        zip([*(bucket.length for bucket in buckets), 0], bucket_offsets)
    )
    run_offsets = select_columns(
        runs, "run", shift="sum(size) OVER (PARTITION BY length ORDER BY run) - size"
    )
    num_runs = sum(bucket.runs for bucket in buckets)
    return with_columns(
        broadcast_or_salted_join(
            chunks, run_offsets, num_runs, "run", spread_by="place_in_run"
        ),
        place_in_bucket="shift + place_in_run",
        sequence_id=f"{lookup('length', first_id_by_length)} + shift + place_in_run",
    )


def pack_sequences(
    docs: DataFrame, encoder: DocumentEncoder, max_length: int = 4096
) -> DataFrame:
    """Tokenize documents and return one row per sequence, each a chunk of a single document.

    `ids` holds `length` token ids from offset `start` of a document with `doc_tokens` tokens.
    `place_in_bucket` is the zero-based index among sequences of the same length, so dividing
    `place_in_bucket * length` by a token budget gives a batch number. `sequence_id` is the global
    zero-based index, longest bucket first. Within a bucket, both follow input partition order.

    Null or empty text is encoded as just the end-of-document token. Every row is packed, including
    duplicates and rows with a null `doc_id`. Other columns are dropped, and empty input produces
    empty output.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    texts = select_columns(docs, doc_id="bigint(doc_id)", text="text")
    chunks = texts.mapInArrow(
        partial(_cut, encoder=encoder, max_length=max_length), _PIECES_SCHEMA
    )
    run_id_expr = f"bigint(spark_partition_id()) * {2 * max_length} + length"
    return _assign_global_positions(
        staged(with_columns(chunks, run=run_id_expr))
    ).select(
        "sequence_id",
        "length",
        "place_in_bucket",
        "doc_id",
        "start",
        "doc_tokens",
        "ids",
    )


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write the output of `pack_sequences` to a new folder as Parquet, partitioned by `length`."""
    sequences.write.partitionBy("length").parquet(folder, compression="zstd")
