"""Test BWT merging against sorted suffixes, and substring deduplication against brute force."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import queries
from ledgerloom.llm.bwt import BwtMerge, transform
from ledgerloom.llm.repeats import _find_candidates, remove_repeats
from ledgerloom.llm.words import to_utf8_buffer
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    build_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

STRINGS = st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=14).map(bytes)
SHARDS = st.lists(STRINGS, min_size=1, max_size=4)


def reference_remove_repeats(rows: list[tuple], window: int) -> dict[tuple, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                repeat_mask[i : i + window] = b"\x01" * window
            seen.add(data[i : i + window])
        spans = [match.span() for match in re.finditer(b"\x01+", repeat_mask)]
        results[doc_id, text] = spans, bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
    return results


def assert_matches_reference(actual: list, rows: list[tuple], window: int) -> None:
    expected = reference_remove_repeats(rows, window)
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.removed, bytes(row.kept)) == expected[row.doc_id, row.text]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(SHARDS, min_size=1, max_size=4), st.integers(1, 16))
def test_bwt_merge_matches_suffix_order_and_lcp_array(shards, depth):
    merge = BwtMerge(
        [transform(*to_utf8_buffer(pa.array(shard))) for shard in shards], depth
    )
    suffixes_by_shard = [
        sorted(s[i:] for s in shard for i in range(len(s) + 1)) for shard in shards
    ]
    suffixes = [suffix[:depth] for shard in suffixes_by_shard for suffix in shard]
    assert merge.interleave.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    sorted_suffixes = sorted(suffixes)
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert merge.common.tolist() == expected_lcp

    strings = [string for shard in shards for string in shard]
    symbols, rows = merge.invert(np.array(list(map(len, strings))))
    assert symbols.tobytes() == b"".join(strings)
    suffixes_in_text_order = [
        string[i:][:depth] for string in strings for i in range(len(string))
    ]
    assert [suffixes[row] for row in rows] == suffixes_in_text_order
    is_repeated = [
        len(suffix) == depth and suffixes.count(suffix) > 1 for suffix in suffixes
    ]
    assert (merge.repeated_intervals() >= 0).tolist() == is_repeated


def test_remove_repeats_handles_edge_cases_and_window_boundary(spark):
    text = generate_text(99, 200)
    rows = [
        *build_edge_case_rows(),
        (100, text),
        (101, f"#{text[:99]}#"),
        (102, f"%{text[5:105]}%"),
    ]
    rows += [
        (0, text[400:600]),
        (103, text),
        (104, "é" * 60 + "è"),
        (105, "x" + "é" * 60 + "ê"),
    ]
    rows += [
        (None, text[:300]),
        (106, text[:50] + "|" * 30),
        (107, "|" * 30 + text[50:100]),
    ]
    actual = remove_repeats(with_conflicting_columns(create_df(spark, rows))).collect()
    assert_matches_reference(actual, rows, 100)
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize(
    ("window", "max_group"), [(2, 4), (13, 1), (30, 4096), (100, 3)]
)
def test_splitting_skewed_keys_does_not_change_result(spark, window, max_group):
    rng = random.Random(window)
    passages = [
        generate_text(seed, 30)[: rng.randint(window // 3, window + 9)]
        for seed in range(4)
    ]
    fragments = [*passages, *"a\0"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 12)))) for n in range(90)
    ]
    docs_df = create_df(spark, rng.sample(rows, len(rows)))
    result_df = remove_repeats(
        docs_df, window, bucket_bytes=20_000, shards=3, max_group=max_group
    )
    assert_matches_reference(result_df.collect(), rows, window)


def test_candidates_are_deduplicated_to_earliest_document_within_partition(spark):
    rows = [(doc_id, 0, generate_text(1, 200).encode()) for doc_id in range(50, 0, -1)]
    texts_df = spark.createDataFrame(rows, "doc bigint, tie int, text binary").coalesce(
        1
    )
    actual = _find_candidates(texts_df, 100).collect()
    assert len(actual) == len(rows)
    assert {
        row.doc
        for row in actual
        for candidate in row.candidates
        if not candidate.copied
    } == {1}


def test_duplicate_row_flagged_as_copy_in_only_one_partition(spark):
    text = generate_text(1, 200)
    first_partition = [(1, text), (1, text), (2, f"{text} and more")]
    second_partition = [(2, f"{text} and more")]
    rdd = spark.sparkContext.parallelize(
        [first_partition, second_partition], 2
    ).flatMap(list)
    docs_df = spark.createDataFrame(rdd, "doc_id bigint, text string")
    assert_matches_reference(
        remove_repeats(docs_df).collect(), first_partition + second_partition, 100
    )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 99))]])
def test_input_without_repeats_is_unchanged(spark, rows):
    assert_matches_reference(
        remove_repeats(create_df(spark, rows)).collect(), rows, 100
    )


def test_repeated_substrings_on_sample_data(compiling_spark, sample_dir):
    expected = []
    for (doc_id, text), (spans, kept_bytes) in reference_remove_repeats(
        read_rows(sample_dir), 100
    ).items():
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert (
        sorted(queries.repeated_substrings(compiling_spark, sample_dir).collect())
        == expected
    )
