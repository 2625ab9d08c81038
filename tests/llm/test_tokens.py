"""Test that packed sequences and token files round-trip the tokenizer's IDs exactly."""

import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from ledgerloom.llm import queries, words
from ledgerloom.llm.packing import decompose_lengths, pack_sequences, write_buckets
from ledgerloom.llm.planes import PlaneLayout, PlaneReader, PlaneWriter
from ledgerloom.llm.token_files import (
    read_manifest,
    read_token_files,
    write_token_files,
)
from ledgerloom.llm.tokens import (
    ID_TYPE,
    WORD_TOKENIZER,
    DocumentEncoder,
    resolve_vocabulary_path,
)
from tests.llm.corpus import (
    create_df,
    build_edge_case_rows,
    read_rows,
    with_conflicting_columns,
)


def encode_rows(
    rows: list[tuple], end_id: int, tokenizer_name: str = WORD_TOKENIZER
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(tokenizer_name))
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    )
    return [
        (row[0], np.array([*token_ids, end_id], ID_TYPE).tobytes())
        for row, token_ids in zip(rows, encoded)
    ]


def split_into_chunks(doc_id: int | None, ids: bytes, max_length: int) -> list[tuple]:
    chunks, start, num_tokens = [], 0, len(ids) // 4
    while start < num_tokens:
        length = min(max_length, 1 << (num_tokens - start).bit_length() - 1)
        chunks.append(
            (doc_id, start, length, num_tokens, ids[4 * start : 4 * (start + length)])
        )
        start += length
    return chunks


@pytest.fixture(scope="module")
def encoder(spark) -> DocumentEncoder:
    return DocumentEncoder(spark, resolve_vocabulary_path(WORD_TOKENIZER), end_id=2)


def test_lengths_decompose_into_powers_of_two():
    doc_indices, exponents = decompose_lengths(np.array([5000, 1, 8192]), 4096)
    assert (1 << exponents).tolist() == [4096, 512, 256, 128, 8, 1, 4096, 4096]
    assert doc_indices.tolist() == [0, 0, 0, 0, 0, 1, 2, 2]


def test_word_cache_returns_all_results_when_full():
    cache = words.WordCache(
        lambda misses: pa.array([len(w) for w in misses.to_pylist()]), max_bytes=60
    )
    for batch in (["a", "bb", "a"], ["ccc", "bb", "dddd", "eeeee"], ["eeeee", ""], []):
        assert cache(pa.array(batch, pa.string())).to_pylist() == list(map(len, batch))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_cases_are_packed_losslessly_with_contiguous_sequence_ids(
    spark, name, monkeypatch
):
    monkeypatch.setattr(words, "SLICE_BYTES", 300)
    docs_df = with_conflicting_columns(create_df(spark, build_edge_case_rows()))
    packed = sorted(
        pack_sequences(
            docs_df, DocumentEncoder(spark, resolve_vocabulary_path(name), 2), 64
        ).collect()
    )
    expected = [
        chunk
        for row in encode_rows(build_edge_case_rows(), 2, name)
        for chunk in split_into_chunks(*row, 64)
    ]
    actual = [(c.doc_id, c.start, c.length, c.doc_tokens, bytes(c.ids)) for c in packed]
    assert Counter(actual) == Counter(expected)
    assert [chunk.sequence_id for chunk in packed] == list(range(len(packed)))
    by_length = groupby(packed, lambda chunk: chunk.length)
    buckets = [
        (length, [chunk.place_in_bucket for chunk in group])
        for length, group in by_length
    ]
    assert [length for length, _ in buckets] == [64, 32, 16, 8, 4, 2, 1]
    assert all(positions == list(range(len(positions))) for _, positions in buckets)


def test_packed_sequences_on_sample_data(compiling_spark, small_dir):
    actual = queries.packed_sequences(compiling_spark, small_dir).collect()
    chunks = (
        chunk
        for row in encode_rows(read_rows(small_dir), 2)
        for chunk in split_into_chunks(*row, 4096)
    )
    expected = [
        (doc_id, start, length, zlib.crc32(ids), total)
        for doc_id, start, length, total, ids in chunks
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert sorted(row[5:] for row in actual) == [(i, 0) for i in range(len(actual))]


def test_packing_partitions_by_length_and_handles_empty_or_invalid_input(
    spark, encoder, tmp_path
):
    write_buckets(
        pack_sequences(create_df(spark, [(1, "a b c d")]), encoder),
        str(tmp_path / "out"),
    )
    assert sorted(p.name for p in (tmp_path / "out").glob("length=*")) == [
        "length=1",
        "length=4",
    ]
    assert pack_sequences(create_df(spark, []), encoder).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(create_df(spark, []), encoder, max_length=100)


def serialize_token_ids(ids: np.ndarray, layout: PlaneLayout) -> bytes:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    for doc_id, doc_tokens in enumerate(np.array_split(ids, 3)):
        writer.add(
            pa.array([doc_id or None], pa.int64()),
            doc_tokens,
            np.array([len(doc_tokens)]),
        )
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize(
    ("id_bits", "block_size"), [(1, 1), (16, 50), (17, 13), (32, 1000)]
)
def test_plane_reader_reads_arbitrary_token_ranges(plane_bits, id_bits, block_size):
    ids = np.random.default_rng(0).integers(0, 1 << id_bits, 200).astype(ID_TYPE)
    reader = PlaneReader(
        pa.BufferReader(
            serialize_token_ids(ids, PlaneLayout(block_size, id_bits, plane_bits))
        )
    )
    assert reader.doc_ids.to_pylist() == [None, 1, 2]
    assert reader.boundaries.tolist() == [0, 67, 134, 200]
    for start, end in ((0, 200), (0, 1), (49, 51), (50, 100), (199, 200)):
        assert np.array_equal(reader.ids(start, end), ids[start:end])


def test_plane_encoding_improves_compression_and_detects_corruption():
    ids = np.random.default_rng(0).zipf(1.2, 100_000).clip(max=49_000).astype(ID_TYPE)
    data = serialize_token_ids(ids, PlaneLayout(1 << 16, 16, 8))
    assert len(data) < len(zstandard.compress(ids.tobytes()))
    # Both files are deliberately corrupted: one is truncated, the other has a flipped bit.
    with pytest.raises(ValueError, match="Not a complete file"):
        PlaneReader(pa.BufferReader(data[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(
            pa.BufferReader(data[:900] + bytes([data[900] ^ 1]) + data[901:])
        ).ids(0, 1)


def test_edge_cases_are_written_in_order_across_files(
    spark, encoder, tmp_path, monkeypatch
):
    monkeypatch.setattr(words, "SLICE_BYTES", 300)
    output_dir = str(tmp_path / "token files")
    docs_df = with_conflicting_columns(create_df(spark, build_edge_case_rows()))
    write_token_files(
        docs_df, output_dir, encoder, plane_bits=1, block_size=128, file_size=100
    )
    (tmp_path / "token files" / "left-by-a-lost-task.planes").write_bytes(b"half")

    stored = read_token_files(spark, output_dir).orderBy("start").collect()
    assert read_manifest(spark, output_dir).count() > 3
    actual = [(row.doc_id, bytes(row.ids)) for row in stored]
    assert Counter(actual) == Counter(encode_rows(build_edge_case_rows(), 2))
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(row.doc_id for row in stored[1:]),
    ]
    assert [row.start for row in stored[1:]] == list(
        accumulate(r.n_tokens for r in stored[:-1])
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, encoder)


def test_token_files_round_trip_empty_input(spark, encoder, tmp_path):
    write_token_files(create_df(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_stored_token_ids_on_sample_data_with_many_partitions(
    compiling_spark, small_dir
):
    spark = compiling_spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    documents = sorted(encode_rows(read_rows(small_dir), 1))
    offsets = accumulate((len(ids) // 4 for _, ids in documents), initial=0)
    expected = [
        (doc_id, offset, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), offset in zip(documents, offsets)
    ]
    assert sorted(queries.stored_token_ids(spark, small_dir).collect()) == expected
