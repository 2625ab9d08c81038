"""Tests of the prefix-filtered join against a brute-force sliding-window search."""

import random
import re

import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.plain_sql import BENCHMARK_CONTAMINATION
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def tokenize_words(text: str | None) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def assert_matches_reference(actual: list, items: list[tuple]) -> None:
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    for row in actual:
        words = tokenize_words(row.text)
        spans = (
            (start, end)
            for end in range(len(words) + 1)
            for start in range(max(end - 10, 0), end)
        )
        hits = sorted(
            (start, end) for start, end in spans if words[start:end] in ngram_index
        )
        item_ids = {
            item for start, end in hits for item in ngram_index[words[start:end]]
        } - {None}
        covered_positions = {pos for hit in hits for pos in range(*hit)}
        assert (row.n_words, row.hits, row.n_hit) == (
            len(words),
            hits,
            len(covered_positions),
        )
        assert (row.item_ids, row.contaminated) == (sorted(item_ids), bool(hits))


def test_edge_case_documents_and_items_match_reference(spark):
    long_text = generate_text(1, 30_000).split()
    items = [
        (1, " ".join(long_text[245:270])),
        (2, " ".join(long_text[-12:]).upper()),
        (3, "two"),
    ]
    items += [
        (3, "two"),
        (4, None),
        (5, "..."),
        (None, generate_text(4, 10)),
        (6, "é"),
        (7, "İé"),
    ]
    items += [
        (8, generate_text(5, 9) + " different"),
        (9, generate_text(7, 60)),
        (10, generate_text(7, 11)),
    ]
    docs_df = with_conflicting_columns(create_df(spark, build_edge_case_rows()))
    actual = find_contamination(docs_df, create_df(spark, items, "benchmark")).collect()
    assert len(actual) == len(build_edge_case_rows())
    assert {item for row in actual for item in row.item_ids} == {1, 2, 3, 6, 9, 10}
    assert_matches_reference(actual, items)
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize(
    ("shingle_words", "filter_bits", "broadcast_rows"),
    [(5, 1 << 26, 500_000), (2, 64, 0)],
)
def test_matches_reference_when_all_shingles_are_frequent(
    spark, monkeypatch, shingle_words, filter_bits, broadcast_rows
):
    monkeypatch.setattr("ledgerloom.operators.joins.MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 600)))) for n in range(40)]
    items = [(n, ",".join(rng.choices("AB", k=4 + n))) for n in range(14)]
    docs_df = create_df(spark, rows)
    benchmark_df = create_df(spark, items, "benchmark")
    result_df = find_contamination(
        docs_df, benchmark_df, 10, shingle_words, filter_bits
    )
    assert_matches_reference(result_df.collect(), items)


def test_empty_documents_or_benchmark(spark):
    rows = [(1, "some text")]
    assert (
        find_contamination(
            create_df(spark, []), create_df(spark, rows, "benchmark")
        ).count()
        == 0
    )
    result_df = find_contamination(
        create_df(spark, rows), create_df(spark, [], "benchmark")
    )
    assert_matches_reference(result_df.collect(), [])


def test_sample_matches_reference_sql(compiling_spark, sample_dir):
    expected = run_sql(BENCHMARK_CONTAMINATION, sample_dir)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        queries.benchmark_contamination(compiling_spark, sample_dir), expected
    )
