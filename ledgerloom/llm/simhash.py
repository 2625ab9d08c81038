"""Near-duplicate detection with SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

For a Hamming radius r there are 2^(r+1) - 1 bit masks such that any r bits are all excluded by at
least one of them. Two fingerprints within the radius therefore collide in that mask's hash table,
so there are no false negatives. Oversized buckets are split recursively on the bits outside their
mask, which preserves this guarantee.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import with_columns, to_aliased_columns, select_columns
from ledgerloom.llm.columns import DOCUMENT_KEY, restore_columns, stash_columns
from ledgerloom.llm.words import expand_group_indices
from ledgerloom.operators.components import label_components, merge_labels
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import salted_join
from ledgerloom.session import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_SIZE = 1024

_FINGERPRINT_BITS = 64
_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                fingerprint(text.as_py() or b"", shingle_words)
                for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(values, "int64")
            )

    texts = select_columns(
        docs, doc_id="bigint(doc_id)", **DOCUMENT_KEY, text="binary(text)"
    )
    schema = "doc_id bigint, id_hash bigint, text_hash bigint, fingerprint bigint"
    return checkpoint(texts.mapInArrow(fingerprint_batches, schema))


def build_covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build masks containing `fixed_bits` such that any `radius` other bits are excluded by one.

    Each free bit is assigned a non-zero binary vector of length radius + 1, and mask v contains the
    bits whose vector has an odd dot product with v. Some v is orthogonal to any `radius` vectors.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(_FINGERPRINT_BITS) if not fixed_bits >> bit & 1]
    bit_vectors = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    return [
        fixed_bits
        | sum(
            1 << bit
            for bit, bit_vector in bit_vectors
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def _to_bigint_literal(bits: int) -> str:
    return f"{bits - (bits >> (_FINGERPRINT_BITS - 1) << _FINGERPRINT_BITS)}L"


def _build_table_entries(
    members: DataFrame, mask_families: dict[int, Sequence[int]]
) -> DataFrame:
    """Explode each fingerprint into one hash table entry per mask refining its current `mask`."""
    mask_literals = {
        mask: ", ".join(map(_to_bigint_literal, family))
        for mask, family in mask_families.items()
    }
    map_args = (
        f"{_to_bigint_literal(mask)}, array({family})"
        for mask, family in mask_literals.items()
    )
    entries = with_columns(members, finer=f"explode(map({', '.join(map_args)})[mask])")
    bucket_expr = "xxhash64(finer, fingerprint & finer)"
    return select_columns(entries, "fingerprint", mask="finer", bucket=bucket_expr)


def _build_candidate_buckets(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Build buckets of at most `max_bucket_size` `members`; any pair within `radius` shares one."""
    members, masks, levels = with_columns(fingerprints, mask="0L"), {0}, []
    while True:
        mask_families = {mask: build_covering_masks(radius, mask) for mask in masks}
        entries = _build_table_entries(members, mask_families)
        if levels:
            entries = checkpoint(entries.distinct())
        sizes = checkpoint(
            entries.groupBy("bucket")
            .agg(*to_aliased_columns(size="count(*)"))
            .filter("size > 1")
        )
        within_limit = sizes.filter(f"size <= {max_bucket_size}")
        oversized = sizes.filter(f"size > {max_bucket_size}")
        if oversized.isEmpty():
            levels.append(entries.join(within_limit, "bucket"))
            break
        sized_entries = checkpoint(
            salted_join(entries, sizes, "bucket", spread_by="fingerprint")
        )
        levels.append(sized_entries.filter(f"size <= {max_bucket_size}"))
        members = sized_entries.filter(f"size > {max_bucket_size}").select(
            "fingerprint", "mask"
        )
        masks = {
            mask % (1 << _FINGERPRINT_BITS)
            for (mask,) in members.select("mask").distinct().collect()
        }
    aggregations = to_aliased_columns(members="sort_array(collect_list(fingerprint))")
    return union_all(
        level.groupBy("bucket").agg(*aggregations) for level in levels
    ).select("members")


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare each bucket's members pairwise and link each to the first one in its component."""
    for batch in batches:
        values = np.asarray(batch["members"].flatten())
        sizes = np.asarray(batch["members"].value_lengths())
        bucket_ids, positions = expand_group_indices(sizes)
        num_following = sizes[bucket_ids] - positions - 1
        labels = active = np.arange(len(values))
        for step in range(1, sizes.max()):
            active = active[num_following[active] >= step]
            differing_bits = (values[active] ^ values[active + step]).view(np.uint64)
            matches = active[np.bitwise_count(differing_bits) <= radius]
            labels = merge_labels(labels, matches, matches + step)
        has_edge = labels != np.arange(len(values))
        yield pa.record_batch({"a": values[has_edge], "b": values[labels[has_edge]]})


def find_fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return the connected `component` of each `fingerprint` within `max_distance` of another.

    The input fingerprints must be distinct.
    """
    if max_bucket_size < 1 << (max_distance + 1):
        raise ValueError(
            f"A distance of {max_distance} needs buckets larger than {max_bucket_size}"
        )
    buckets = _build_candidate_buckets(
        fingerprints.select("fingerprint"), max_distance, max_bucket_size
    )
    edges = buckets.mapInArrow(
        partial(_find_spanning_edges, radius=max_distance), "a bigint, b bigint"
    )
    return label_components(edges).toDF("fingerprint", "component")


def _find_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's fingerprint, and each distinct one's group representative (`first`)."""
    doc_fingerprints = _compute_fingerprints(docs, shingle_words)
    first_row_expr = (
        f"min(struct(doc_id IS NULL AS unnamed, doc_id, {', '.join(DOCUMENT_KEY)}))"
    )
    fingerprints = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(
            *to_aliased_columns(first=first_row_expr)
        )
    )
    components = find_fingerprint_components(
        fingerprints, max_distance, max_bucket_size
    )
    representatives = fingerprints.join(components, "fingerprint").groupBy("component")
    representatives = representatives.agg(*to_aliased_columns(first="min(first)"))
    clustered = salted_join(
        components, representatives, "component", spread_by="fingerprint"
    ).drop("component")
    return doc_fingerprints, fingerprints.join(
        components, "fingerprint", "left_anti"
    ).unionByName(clustered)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return only the `doc_id`, 64-bit `fingerprint` and `component_id` of each row.

    Fingerprints that differ in at most `max_distance` bits are linked, and `component_id` is the
    smallest `doc_id` in the connected component; it is null only if all those ids are null.
    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
    shingle counts as one shingle. Null and empty texts have fingerprint 0, which links like any
    other. `max_bucket_size` limits the comparisons per bucket and never changes the result.
    """
    doc_fingerprints, groups = _find_group_representatives(
        docs, shingle_words, max_distance, max_bucket_size
    )
    component_ids = select_columns(groups, "fingerprint", component_id="first.doc_id")
    labelled_docs = salted_join(
        doc_fingerprints.select("doc_id", "fingerprint"),
        component_ids,
        "fingerprint",
        "doc_id",
    )
    return labelled_docs.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest `doc_id`.

    Groups are defined as in `find_near_duplicate_groups`. Null ids sort last, and ties are broken
    by a hash of the text.
    """
    _, groups = _find_group_representatives(
        docs, shingle_words, max_distance, max_bucket_size
    )
    key_columns = list(DOCUMENT_KEY)
    representative_keys = checkpoint(
        groups.select("first.*").select(key_columns).distinct()
    )
    representatives = stash_columns(docs, **DOCUMENT_KEY).join(
        representative_keys, key_columns, "left_semi"
    )
    return restore_columns(representatives.dropDuplicates(key_columns))
