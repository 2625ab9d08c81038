"""Detect benchmark contamination in documents using a prefix-filtered set join in Spark SQL.

Each window of a benchmark item is a set of shingles. A document that contains the window contains
all of its shingles, so with shingles ordered by frequency the prefix filter needs only the rarest
one (Chaudhuri et al., 2006), which serves as the join key. Length and positional filters then prune
the candidates (Xiao et al., 2008), and the remaining ones are verified word by word.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import (
    with_columns,
    literal,
    to_aliased_columns,
    select_columns,
)
from ledgerloom.llm.columns import (
    DOCUMENT_KEY,
    extract_all_matches,
    ascii_lower,
    restore_columns,
    stash_columns,
)
from ledgerloom.operators.joins import salted_join, broadcast_or_salted_join
from ledgerloom.session import checkpoint
from ledgerloom.sources.scratch import staged

WINDOW_WORDS = 10
SHINGLE_WORDS = 5

# Matches ASCII alphanumerics and all non-ASCII characters. Excluded characters are listed one by
# one, because Java regex uses a lookup table for single characters but tests ranges sequentially.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_WORDS = extract_all_matches(ascii_lower("text"), _WORD_PATTERN)
# Documents are scanned in blocks of this many words, so row size doesn't grow with document length.
_BLOCK_WORDS = 256


def _extract_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct item window as a `passage`, with the `item_ids` that contain it."""
    starts_expr = f"sequence(1, greatest(size(words) - {window_words - 1}, 1))"
    passages_expr = (
        f"explode(transform({starts_expr}, at -> slice(words, at, {window_words})))"
    )
    windows = select_columns(
        select_columns(items, "item_id", words=_WORDS), "item_id", passage=passages_expr
    )
    by_passage = windows.filter("size(passage) > 0").groupBy("passage")
    return checkpoint(
        by_passage.agg(*to_aliased_columns(item_ids="collect_set(item_id)"))
    )


def _extract_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Explode windows into shingle hashes with their `offset`. A short window yields one shingle."""
    starts_expr = f"sequence(1, greatest(size(passage) - {shingle_words - 1}, 1))"
    hashes_expr = (
        f"transform({starts_expr}, at -> xxhash64(slice(passage, at, {shingle_words})))"
    )
    return windows.selectExpr("*", f"posexplode({hashes_expr}) AS (offset, shingle)")


def _find_candidate_occurrences(
    docs: DataFrame,
    shingles: DataFrame,
    shingle_words: int,
    margin: int,
    filter_bits: int,
) -> DataFrame:
    """Find candidate shingle matches in the documents, with `margin` words of context on each side.

    Membership is tested with a fixed-size bitmap (a single-hash Bloom filter), which can be
    broadcast regardless of the benchmark's size.
    """
    slot_expr = f"pmod(shiftright(shingle, 6), {max(filter_bits // 64, 1)})"
    bit_expr = "int(shingle & 63)"
    bitmap = shingles.groupBy(*to_aliased_columns(slot=slot_expr)).agg(
        *to_aliased_columns(bits=f"bit_or(shiftleft(1L, {bit_expr}))")
    )
    widths = (
        select_columns(shingles, width=f"least(size(passage), {shingle_words})")
        .distinct()
        .collect()
    )
    widths = ", ".join(str(row.width) for row in widths) or shingle_words

    block_starts_expr = f"sequence(0, greatest(size(words) - 1, 0), {_BLOCK_WORDS})"
    base_expr = f"greatest(first - {margin}, 0)"
    context_words = shingle_words + 2 * margin
    block_expr = f"struct(first, {base_expr}, slice(words, {base_expr} + 1, {_BLOCK_WORDS + context_words}))"
    blocks = select_columns(docs, **DOCUMENT_KEY, words=_WORDS).selectExpr(
        *DOCUMENT_KEY,
        "size(words) AS n_words",
        f"inline(transform({block_starts_expr}, first -> {block_expr})) AS (first, base, block)",
    )
    last_position_expr = (
        f"greatest(least(first + {_BLOCK_WORDS - 1}, n_words - width), first)"
    )
    doc_shingles = with_columns(blocks, width=f"explode(array({widths}))")
    doc_shingles = with_columns(
        doc_shingles, position=f"explode(sequence(first, {last_position_expr}))"
    )
    doc_shingles = with_columns(
        doc_shingles, shingle="xxhash64(slice(block, position - base + 1, width))"
    )
    candidates = with_columns(doc_shingles, slot=slot_expr).join(
        F.broadcast(bitmap), "slot"
    )
    words_before_expr = f"least(position, {margin})"
    return staged(
        select_columns(
            candidates.filter(
                f"getbit(bits, {bit_expr}) = 1 AND position + width <= n_words"
            ),
            *DOCUMENT_KEY,
            "n_words",
            "position",
            "shingle",
            before=words_before_expr,
            context=f"slice(block, position - {words_before_expr} - base + 1, {context_words})",
        )
    )


def _index_by_rarest_shingle(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Index each window by its rarest shingle in the corpus, breaking ties by window frequency."""
    tagged_shingles = select_columns(occurrences, "shingle", in_corpus="true")
    tagged_shingles = tagged_shingles.union(
        select_columns(shingles, "shingle", in_corpus="false")
    ).groupBy("shingle")
    counts = tagged_shingles.agg(
        *to_aliased_columns(
            in_corpus="count_if(in_corpus)", in_items="count_if(NOT in_corpus)"
        )
    )
    shingles_with_counts = salted_join(shingles, counts, "shingle", spread_by="passage")
    rarest_agg = to_aliased_columns(
        rarest="min(struct(in_corpus, in_items, shingle, offset))"
    )
    prefixes = (
        shingles_with_counts.groupBy("passage", "item_ids")
        .agg(*rarest_agg)
        .filter("rarest.in_corpus > 0")
    )
    return checkpoint(
        prefixes.select("rarest.shingle", "rarest.offset", "passage", "item_ids")
    )


def _verify_occurrences(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the exact window matches as half-open word ranges [`start`, `end`)."""
    num_cells = (
        prefixes.agg(*to_aliased_columns(n="sum(size(passage) + size(item_ids))"))
        .first()
        .n
        or 0
    )
    candidates = broadcast_or_salted_join(
        occurrences, prefixes, num_cells, "shingle", "id_hash, position"
    )
    spans = with_columns(
        candidates, start="position - offset", end="position - offset + size(passage)"
    )
    in_bounds_spans = spans.filter(
        "size(passage) <= n_words AND start >= 0 AND end <= n_words"
    )
    span_words_expr = "slice(context, greatest(before - offset, 0) + 1, size(passage))"
    return in_bounds_spans.filter(f"{span_words_expr} = passage")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    filter_bits: int = 1 << 26,
) -> DataFrame:
    """Annotate each document with the word spans that match a window of a benchmark item.

    `items` must have `item_id` and `text` columns. A window is `window_words` consecutive words of
    an item, or the whole item if it is shorter. Text is split into words on ASCII punctuation,
    whitespace and control characters, and ASCII letters are lowercased. `shingle_words` and
    `filter_bits` affect only performance.

    Adds `n_words`; `hits`, the matches as word positions (`start`, `end`); `n_hit`, the number of
    words covered by any match; the sorted `item_ids` of the matched items; and `contaminated`.

    Null or empty text has no words, so such items produce no windows. Duplicate items count once.
    An item with a null id still produces hits but is omitted from `item_ids`.
    """
    shingle_words = min(shingle_words, window_words)
    shingles = _extract_shingles(_extract_windows(items, window_words), shingle_words)
    margin = window_words - shingle_words
    occurrences = _find_candidate_occurrences(
        docs, shingles, shingle_words, margin, filter_bits
    )
    matches = _verify_occurrences(
        occurrences, _index_by_rarest_shingle(shingles, occurrences)
    )
    aggregations = to_aliased_columns(
        hits="sort_array(collect_set(struct(start, end)))",
        item_ids="sort_array(array_distinct(flatten(collect_set(item_ids))))",
    )
    # Materialize the hits so Spark knows their size before deciding whether to shuffle the texts.
    hits_per_doc = staged(matches.groupBy(*DOCUMENT_KEY).agg(*aggregations))
    n_words_expr = f"bigint(regexp_count(coalesce(text, ''), {literal(_WORD_PATTERN)}))"
    df = stash_columns(docs, **DOCUMENT_KEY, n_words=n_words_expr)
    df = df.join(hits_per_doc, list(DOCUMENT_KEY), "left")
    covered_words_expr = (
        "seen.words + greatest(hit.end - greatest(hit.start, seen.reach), 0)"
    )
    merge_expr = (
        f"struct({covered_words_expr} AS words, greatest(seen.reach, hit.end) AS reach)"
    )
    return restore_columns(
        with_columns(df, hits="coalesce(hits, array())"),
        n_words="n_words",
        hits="hits",
        n_hit=f"aggregate(hits, struct(0L AS words, 0 AS reach), (seen, hit) -> {merge_expr}).words",
        item_ids="coalesce(item_ids, array())",
        contaminated="size(hits) > 0",
    )
