"""Check SQL dump parsing against a character-level reference parser, plus dump/CSV round trips."""

from pathlib import Path

import pytest

from ledgerloom.operators.frames import create_local_df
from ledgerloom.schemas import COMPANIES, EXPORT_NAMES, EXPORTS, REMARKS, SQL_DUMPS
from ledgerloom.sources import dumps, queries
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.raw import raw_table_spec
from ledgerloom.warehouse.queries import load_dim_company
from tests.comparison import assert_same_rows
from tests.deliveries import companies, append_table_file
from tests.dump_scanner import parse_dump

# Synthetic strings and dumps that deliberately contain edge cases or malformed SQL.
EDGE_CASE_TEXTS = (
    'say "hi", ok',
    "back\\slash\\",
    "\\\"'",
    " padded\t",
    "a\nb\r\nc\rd",
    "#₹𝄞",
    "); --",
)
EDGE_CASE_TEXTS += ('"\0', "\0\n")
EDGE_CASE_DUMP = r"""-- don't mind this apostrophe
INSERT INTO `prosandcons` (`cons`, id , `extra`) values ('it''s \'x\' \\ \n', 1, TRUE) ,
    ( '' ,2,nUlL);
INSERT INTO prosandcons VALUES(3,'INSERT INTO analysis VALUES (1);','NULL','a''b');
INSERT INTO other VALUES (1); insert into analysis VALUES (1);
INSERT INTO analysis VALUES (1, 'open'; INSERT INTO analysis VALUES (1) (2);
INSERT INTO analysis (1); INSERT INTO analysis (id,) VALUES (1);
INSERT INTO analysis VALUES (-1.50e3);
INSERT INTO analysis VALUES (1, 'cut off); INSERT INTO analysis VALUES (9);"""


def test_sample_dump_extract_matches_reference_parser(spark, sample_dir):
    dump_rows = Delivery(spark, sample_dir).read(SQL_DUMPS).collect()
    expected = [row for dump in dump_rows for row in parse_dump(*dump)]
    assert_same_rows(queries.sql_dump_extract(spark, sample_dir), expected)


def test_skips_malformed_statements_and_maps_values_by_column_name(spark, store):
    dumps_df = create_local_df(spark, [(1, EDGE_CASE_DUMP), (2, "")], SQL_DUMPS.columns)
    assert_same_rows(
        dumps.extract_dumps(store, dumps_df), parse_dump(1, EDGE_CASE_DUMP)
    )
    assert sorted(store.plain_folder(raw_table_spec(REMARKS)).read().collect()) == [
        ("1", None, None, "it's 'x' \\ n"),
        ("2", None, None, None),
        ("3", "INSERT INTO analysis VALUES (1);", "NULL", "a'b"),
    ]
    report = store.last_report("sql_dump_extract")
    assert report["skipped_statements"] == {
        "malformed": 4,
        "other_table": 1,
        "unterminated": 1,
    }
    assert report["rows"] == dict.fromkeys(EXPORT_NAMES, 0) | {
        "prosandcons": 3,
        "analysis": 1,
    }


def test_parses_double_quoted_semicolons_and_empty_tuples(spark, store):
    text = r"""INSERT INTO analysis ("roe", `id`) VALUES ("it's; ""a\")", 'b"'), ( ), ("NULL");"""
    tuples_df = dumps.extract_dumps(
        store, create_local_df(spark, [(1, text)], SQL_DUMPS.columns)
    )
    assert_same_rows(tuples_df, parse_dump(1, text))
    assert [row[3:] for row in sorted(tuples_df.collect())] == [
        (["roe", "id"], cells)
        for cells in ([r'''"it's; ""a\")"''', 'b"'], [], ['"NULL"'])
    ]


def test_very_long_statements_do_not_overflow_stack(spark):
    text = (
        "INSERT INTO analysis VALUES "
        + "(1)," * 50_000
        + "('"
        + r"a''\\" * 200_000
        + "');"
    )
    statements_df = dumps.parse_insert_statements(
        create_local_df(spark, [(1, text)], SQL_DUMPS.columns)
    )
    last_tuple = dumps.dump_tuples(statements_df).filter("tuple_no = 50001").first()
    assert last_tuple.cells == ["a'\\" * 200_000]


def test_dump_export_round_trips_values(spark, tmp_path, store):
    values = [*EDGE_CASE_TEXTS, "", "NULL", "nan", None]
    append_table_file(
        tmp_path,
        "prosandcons",
        [{"id": n, "pros": text} for n, text in enumerate(values)],
    )
    for _ in range(2):
        queries.sql_dump_export(spark, str(tmp_path), store.root.path)
    assert store.last_report("sql_dump_export") == {
        "rows": {"prosandcons": len(values)},
        "absent": [name for name in EXPORT_NAMES if name != "prosandcons"],
    }

    dumps_df = dumps.read_dump_files(spark, f"{store.root.path}/dump/prosandcons")
    tuples = dumps.dump_tuples(dumps.parse_insert_statements(dumps_df)).collect()
    assert {int(row.cells[0]): row.cells[2] for row in tuples} == dict(
        enumerate(values)
    )


def test_raw_csv_round_trips_special_characters_and_rerun_overwrites(
    spark, deliver, store
):
    records = [[text, text, "Name", text] for text in EDGE_CASE_TEXTS]
    sheet_rows = [
        {"workbook_id": 1, "sheet": "companies", "row_no": n, "cells": cells}
        for n, cells in enumerate([["Banner"], ["Symbol"], *records])
    ]
    sheet_rows.append(
        {"workbook_id": 2, "sheet": "analysis", "row_no": 0, "cells": ["Banner"]}
    )
    input_dir = deliver(sheet_rows=sheet_rows)
    for _ in range(2):
        queries.workbook_extract(spark, input_dir, store.root.path)

    raw_dir = Path(store.root.path, "raw", "companies")
    for recursive in (False, True):
        options = {
            "header": True,
            "multiLine": True,
            "escape": '"',
            "recursiveFileLookup": recursive,
        }
        assert spark.read.csv(str(raw_dir), **options).count() == len(records)
    actual_df = Delivery(spark, (store.root / "raw").path).read(COMPANIES)
    assert sorted(list(row[:4]) for row in actual_df.collect()) == sorted(records)
    for csv_file in raw_dir.glob("*.csv"):
        assert csv_file.read_text().splitlines()[0] == ",".join(
            COMPANIES.source_columns
        )
    report = store.last_report("workbook_extract")
    assert report["rows"] == {"companies": len(records), "analysis": 0}
    assert len(report["without_workbook"]) == len(EXPORTS) - 2


def test_csv_without_row_ids_is_read_in_file_order(spark, tmp_path):
    (tmp_path / "companies.csv").write_bytes(
        b'Symbol,Logo,Name\r\nA,,"Old, ""A"""\r\nA,,New\r\n'
    )
    rows = Delivery(spark, str(tmp_path)).read(COMPANIES).orderBy("row_id").collect()
    assert [row.company_name for row in rows] == ['Old, "A"', "New"]


@pytest.mark.parametrize("larger", [0, 1, 2])
def test_last_file_takes_precedence_regardless_of_file_size(spark, tmp_path, larger):
    table_dir = tmp_path / "a delivery" / "companies"
    table_dir.mkdir(parents=True)
    for file_index in range(3):
        padding = "B,,Other\n" * 5000 * (file_index == larger)
        (table_dir / f"part {file_index}.csv").write_text(
            f"Symbol,Logo,Name\n{padding}A,,Entry {file_index}\n"
        )
    companies_df = load_dim_company(spark, str(table_dir.parent))
    assert companies_df.filter("symbol = 'A'").first().company_name == "Entry 2"


def test_extracted_companies_preserve_source_order(spark, deliver, store):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sheet_rows = [
        {"workbook_id": workbook_id, "sheet": "companies", "row_no": n}
        | {"cells": [f"S{n % 3}", None, f"{workbook_id} {n}"]}
        for workbook_id in (10, 9, 2)
        for n in range(40, 1, -1)
    ]
    queries.workbook_extract(spark, deliver(sheet_rows=sheet_rows), store.root.path)
    companies_df = load_dim_company(spark, (store.root / "raw").path)
    assert sorted(row.company_name for row in companies_df.collect()) == [
        "10 38",
        "10 39",
        "10 40",
    ]


def test_missing_table_raises_unless_optional(spark, tmp_path):
    append_table_file(tmp_path, "companies", companies("A"))
    delivery = Delivery(spark, str(tmp_path))
    assert delivery.read(REMARKS, optional=True).count() == 0
    with pytest.raises(FileNotFoundError, match="prosandcons"):
        delivery.read(REMARKS)
