"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ledgerloom.llm import queries
from ledgerloom.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
)
from ledgerloom.operators.frames import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    build_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + 3]).encode(), 42).intdigest()
        for i in shingle_starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints: set[int]) -> list[set[int]]:
    groups = []
    for value in fingerprints:
        neighbors = [
            group
            for group in groups
            if any((value ^ v).bit_count() <= 3 for v in group)
        ]
        groups = [group for group in groups if group not in neighbors] + [
            {value}.union(*neighbors)
        ]
    return groups


def reference_simhash_clusters(rows: list[tuple]) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    component_ids = {}
    for group in reference_groups({value for _, value in fingerprints}):
        doc_ids = (
            doc_id
            for doc_id, value in fingerprints
            if value in group and doc_id is not None
        )
        component_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    return Counter(
        (doc_id, value, component_ids[value]) for doc_id, value in fingerprints
    )


def build_rows_with_duplicates() -> list[tuple]:
    text = generate_text(50, 3000)
    return [
        *build_edge_case_rows(),
        *((200 - n, f"{text} end{n}") for n in range(9)),
        (None, text.upper()),
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("fixed", [0, build_covering_masks(3)[5], (1 << 59) - 1])
def test_masks_cover_every_bit_difference_within_radius(radius, fixed):
    masks = build_covering_masks(radius, fixed)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    differences = np.array(list(map(sum, combinations(free_bits, radius))), np.uint64)
    assert (differences[:, None] & np.array(masks, np.uint64) == 0).any(axis=1).all()
    assert all(mask & fixed == fixed != mask for mask in masks)


@pytest.mark.parametrize("max_bucket", [16, 1024])
def test_components_match_reference_with_skewed_buckets(spark, max_bucket):
    rng = random.Random(0)
    center, fingerprints = rng.getrandbits(64), {0, (1 << 64) - 1}
    while len(fingerprints) < 400:
        fingerprints.add(
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
        )
    fingerprints |= {(1 << 3 * step) - 1 for step in range(21)}
    signed_values = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    fingerprints_df = create_local_df(
        spark, list(zip(signed_values)), {"fingerprint": "bigint"}
    )
    actual = {}
    for value, component in find_fingerprint_components(
        fingerprints_df, 3, max_bucket
    ).collect():
        actual.setdefault(component, set()).add(value % (1 << 64))
    expected = [group for group in reference_groups(fingerprints) if len(group) > 1]
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_near_duplicate_groups_match_reference_on_edge_cases(spark):
    rows = build_rows_with_duplicates()
    actual = find_near_duplicate_groups(
        with_conflicting_columns(create_df(spark, rows))
    ).collect()
    assert Counter(
        (doc_id, value % (1 << 64), group) for doc_id, value, group in actual
    ) == reference_simhash_clusters(rows)
    assert {row.component_id for row in actual if row.doc_id in range(192, 201)} == {
        192
    }


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = build_rows_with_duplicates()
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(create_df(spark, rows))
    ).collect()
    dropped_ids = Counter(doc_id for doc_id, _ in rows) - Counter(
        row.doc_id for row in deduplicated
    )
    assert dropped_ids == Counter([8, 11, 12, None, *range(193, 201)])
    assert_conflicting_columns_preserved(deduplicated)


def test_find_near_duplicate_groups_handles_empty_input(spark):
    assert find_near_duplicate_groups(create_df(spark, [])).count() == 0


def test_simhash_groups_on_sample_data(compiling_spark, sample_dir):
    groups = reference_simhash_clusters(read_rows(sample_dir))
    expected = [(doc_id, f"{value:016x}", group) for doc_id, value, group in groups]
    assert sorted(
        queries.simhash_groups(compiling_spark, sample_dir).collect()
    ) == sorted(expected)
