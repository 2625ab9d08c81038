"""Tests that a line is removed if and only if it appears on enough of a host's pages."""

from collections import Counter

import pytest

from ledgerloom.functions.sql import select_columns
from ledgerloom.llm import queries
from ledgerloom.llm.boilerplate import remove_boilerplate
from ledgerloom.llm.tables import read_table
from ledgerloom.llm.web import extract_url_host, extract_visible_text
from tests.conftest import get_sample_folder
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    build_edge_case_rows,
    with_conflicting_columns,
)


def reference_remove_boilerplate(
    pages: list[tuple], max_ratio: float = 0.1, min_pages: int = 5
) -> Counter:
    def normalize(line: str) -> str:
        return line.strip(" \t\r\v\f")

    pages_per_host = Counter(host for *_, host in pages)
    line_counts = Counter()
    for _, text, host in pages:
        line_counts.update(
            {
                (host, normalize(line))
                for line in (text or "").split("\n")
                if normalize(line)
            }
        )
    frequent_keys = (key for key, n in line_counts.items() if key[0] and n >= min_pages)
    boilerplate = {
        key
        for key in frequent_keys
        if line_counts[key] / pages_per_host[key[0]] > max_ratio
    }
    return Counter(
        (
            page_id,
            text
            and "\n".join(
                x for x in text.split("\n") if (host, normalize(x)) not in boilerplate
            ),
        )
        for page_id, text, host in pages
    )


def create_documents_df(spark, pages: list[tuple]):
    return create_df(
        spark, [(page_id, text, None, host) for page_id, text, host in pages]
    )


def test_ratio_threshold_is_per_host_and_exclusive(spark):
    pages = [(n, f"menu\nown {n}" if n < 5 else "", "large") for n in range(50)]
    pages += [
        (100 + n, f" menu\r\nown {n}\n\nmenu" if n < 5 else None, "small")
        for n in range(49)
    ]
    cleaned = remove_boilerplate(create_documents_df(spark, pages), "source").collect()
    by_id = {row.doc_id: (row.text, row.n_lines, row.n_removed) for row in cleaned}
    assert by_id[0] == ("menu\nown 0", 2, 0)
    assert by_id[100] == ("own 0\n", 4, 2)
    assert (by_id[10], by_id[110]) == (("", 1, 0), (None, 0, 0))


@pytest.mark.parametrize("broadcast_rows", [0, 500_000])
def test_edge_case_rows_match_reference(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("ledgerloom.operators.joins.MAX_BROADCAST_ROWS", broadcast_rows)
    pages = [
        (n, text and f"top\n{text}", host)
        for n, text in build_edge_case_rows()
        for host in ("a", None)
    ]
    pages += [(1, "\n".join(map(str, range(20_000))), "copies")] * 5 + [
        (2, "x\n" * 9, "tiny")
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, pages))
    cleaned = remove_boilerplate(docs_df, "source").collect()
    assert Counter(
        (row.doc_id, row.text) for row in cleaned
    ) == reference_remove_boilerplate(pages)
    assert_conflicting_columns_preserved(cleaned)


def test_empty_input(spark):
    assert remove_boilerplate(create_df(spark, []), "source").count() == 0


def test_extracts_host_and_visible_text(spark):
    html = '<style>p{}</style><script>a="</p>"</script>'
    html += "<LI><a>A</a> &amp;lt; b<!-- <p> --></li> <p>c"
    rows = [
        (1, "HTTPS://me@WWW.Example.org:80/a?b", html),
        (2, "no address", "1 < 2"),
        (3,),
    ]
    pages_df = select_columns(
        create_df(spark, rows, "pages"),
        host=extract_url_host("url"),
        text=extract_visible_text("html"),
    )
    assert pages_df.collect() == [
        ("example.org", "A &lt; b\nc"),
        (None, "1 < 2"),
        (None, None),
    ]


def verify_and_count_removed_lines(spark, folder: str) -> int:
    pages_df = read_table(spark, folder, "pages")
    pages = select_columns(
        pages_df,
        "page_id",
        text=extract_visible_text("html"),
        host=extract_url_host("url"),
    ).collect()
    cleaned = queries.pages_without_boilerplate(spark, folder).collect()
    assert Counter(
        (row.page_id, row.text) for row in cleaned
    ) == reference_remove_boilerplate(pages)
    return sum(row.n_removed for row in cleaned)


def test_removes_nothing_from_sample_below_min_pages(compiling_spark, sample_dir):
    assert verify_and_count_removed_lines(compiling_spark, sample_dir) == 0


def test_removes_boilerplate_from_larger_sample(compiling_spark):
    assert (
        verify_and_count_removed_lines(compiling_spark, get_sample_folder("sf0.1"))
        > 100
    )
