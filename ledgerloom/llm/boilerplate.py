"""Remove boilerplate lines, such as menus and footers, that repeat across a site's pages."""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import (
    with_columns,
    literal,
    to_aliased_columns,
    select_columns,
    quote_identifier,
)
from ledgerloom.llm.columns import stashed_column, restore_columns, stash_columns
from ledgerloom.operators.joins import broadcast_or_salted_join
from ledgerloom.session import checkpoint

MAX_RATIO = 0.1
MIN_PAGES = 5

_LINES = r"split(text, '\n', -1)"
_TRIMMED_LINE = f"btrim(line, {literal(' \t\r\v\f')})"
_LINE_HASH = f"xxhash64({_TRIMMED_LINE})"


def find_boilerplate_lines(
    pages: DataFrame,
    host: str = "host",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return one row per boilerplate (`host`, `line_hash`), with its `pages` count and `ratio`.

    Only hashes are shuffled, after map-side aggregation, so a large host does not cause skew.
    """
    hashes_expr = f"transform(filter({_LINES}, line -> {_TRIMMED_LINE} != ''), line -> {_LINE_HASH})"
    # Append a null hash to every page to get per-host page totals from the same aggregation.
    explode_expr = f"explode(array_append(array_distinct({hashes_expr}), NULL))"
    texts = select_columns(
        pages, host=quote_identifier(host), text="coalesce(text, '')"
    ).filter("host IS NOT NULL")
    counts = select_columns(texts, "host", line_hash=explode_expr).groupBy(
        "host", "line_hash"
    )
    counts = checkpoint(
        counts.agg(*to_aliased_columns(pages="count(*)")).filter(
            f"pages >= {min_pages}"
        )
    )
    host_totals = select_columns(
        counts.filter("line_hash IS NULL"), "host", host_pages="pages"
    )
    line_counts = counts.filter("line_hash IS NOT NULL")
    ratios = broadcast_or_salted_join(
        line_counts, host_totals, host_totals.count(), "host", spread_by="line_hash"
    )
    ratios = select_columns(
        ratios, "host", "line_hash", "pages", ratio="pages / host_pages"
    )
    return ratios.filter(f"ratio > {literal(float(max_ratio))}")


def _build_host_hash_tables(lines: DataFrame) -> DataFrame:
    """Build a small hash table of boilerplate per host, so pages can be cleaned without exploding.

    Regardless of a host's page count, its table has fewer lines than 1 / `max_ratio` average pages.
    """
    host_hashes = lines.groupBy("host").agg(
        *to_aliased_columns(hashes="collect_list(line_hash)", size="count(*)")
    )
    slot_expr = "filter(hashes, entry -> pmod(entry, ceil(sqrt(size))) = slot)"
    slots_expr = f"transform(sequence(0, ceil(sqrt(size)) - 1), slot -> {slot_expr})"
    return checkpoint(select_columns(host_hashes, "host", "size", slots=slots_expr))


def remove_boilerplate(
    pages: DataFrame,
    host: str = "host",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio` of the host's pages.

    Adds `n_lines` and `n_removed`. Lines are trimmed before comparison and counted once per page.
    A line must also appear on at least `min_pages` pages, so small sites don't lose all their text.

    Blank lines are kept, and pages with a null host are left unchanged. Null text stays null and
    has zero lines. A page containing only boilerplate is kept with empty text. Every row counts as
    a page, including duplicate and empty ones.
    """
    hash_tables = _build_host_hash_tables(
        find_boilerplate_lines(pages, host, max_ratio, min_pages)
    )
    num_entries = hash_tables.groupBy().sum("size").first()[0] or 0
    df = stash_columns(pages, host=quote_identifier(host))
    df = broadcast_or_salted_join(
        df,
        hash_tables.drop("size"),
        num_entries,
        "host",
        stashed_column("text"),
        "left",
    )
    df = with_columns(with_columns(df, text=stashed_column("text")), lines=_LINES)
    is_boilerplate = (
        f"array_contains(slots[pmod({_LINE_HASH}, size(slots))], {_LINE_HASH})"
    )
    return restore_columns(
        with_columns(
            df,
            kept=f"if(slots IS NULL, lines, filter(lines, line -> NOT {is_boilerplate}))",
        ),
        text=r"array_join(kept, '\n')",
        n_lines="coalesce(array_size(lines), 0L)",
        n_removed="coalesce(array_size(lines) - array_size(kept), 0L)",
    )
