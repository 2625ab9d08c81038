"""Table writes are atomic and rewrite only the affected partitions."""

from functools import partial

import pytest
from pyspark.errors import PySparkException

from ledgerloom.operators.frames import create_local_df
from ledgerloom.session import run_concurrently
from ledgerloom.sources.files import Journal
from ledgerloom.sources.scratch import staged
from ledgerloom.sources.store import Store, TableSpec

SPEC = TableSpec(
    "layer",
    "things",
    {"key": "int", "version": "int", "text": "string"},
    ("key",),
    "key div 10",
)


@pytest.fixture
def table(store):
    return store.table(SPEC)


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SPEC.columns)


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_missing_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert table.read().dtypes == list(SPEC.columns.items())
    table.create_if_absent()
    assert table.exists() and table.read().count() == 0


def test_upsert_replaces_whole_rows_and_rewrites_only_affected_partitions(table, rows):
    assert table.upsert(rows((1, 5, "a"), (2, 5, "b"), (11, 5, "c"))) == (0, 3, 3)
    snapshot_df = table.read()
    unaffected_dirs = table.folders(["1"])

    assert table.upsert(rows((1, 4, None), (21, 4, "d"))) == (3, 2, 4)
    assert collect_sorted_rows(table.read()) == [
        (1, 4, None),
        (2, 5, "b"),
        (11, 5, "c"),
        (21, 4, "d"),
    ]
    assert table.folders(["1"]) == unaffected_dirs
    assert collect_sorted_rows(snapshot_df) == [(1, 5, "a"), (2, 5, "b"), (11, 5, "c")]


def test_versioned_upsert_ignores_older_and_equal_versions(table, rows):
    table.upsert(rows((1, 5, "a"), (2, 5, "b"), (3, 5, "c")))
    row_counts = table.upsert(
        rows((1, 4, "x"), (2, 5, "x"), (3, 6, "x"), (4, 0, "x")), ["version"]
    )
    assert row_counts == (3, 2, 4)
    assert collect_sorted_rows(table.read()) == [
        (1, 5, "a"),
        (2, 5, "b"),
        (3, 6, "x"),
        (4, 0, "x"),
    ]


def test_failed_write_leaves_table_unchanged(spark, store, rows):
    table = store.table(TableSpec("layer", "unsliced", SPEC.columns))
    table.replace(rows((1, 1, "old")))
    text_expr = "if(id = 99, raise_error('stopped'), 'new') AS text"
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "id AS key", "2 AS version", text_expr
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, 1, "old")]


def test_failed_publish_preserves_previous_version(spark, store):
    store.publish("numbers", spark.range(2))
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(PySparkException, match="stopped"):
        store.publish("numbers", failing_df)
    assert collect_sorted_rows(
        spark.read.parquet(f"{store.root.path}/published/numbers")
    ) == [(0,), (1,)]


def test_removes_only_superseded_versions_from_current_run(spark, store, rows):
    store.table(SPEC).replace(rows((1, 1, "earlier run")))
    current_store = Store(spark, store.root.path)
    for version in (2, 3):
        current_store.table(SPEC).replace(rows((1, version, "this run")))
    current_store.remove_own_superseded()
    assert [
        "v00000001" in folder for folder in current_store.table(SPEC).unused_folders()
    ] == [True]
    assert collect_sorted_rows(current_store.read(SPEC)) == [(1, 3, "this run")]


def test_concurrent_staging_leaves_spark_conf_unchanged(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    staged_dfs = run_concurrently(
        spark, [partial(staged, spark.range(size)) for size in range(4)]
    )
    assert [df.count() for df in staged_dfs] == [0, 1, 2, 3]
    assert spark.conf.get(conf_key) == "false"


def test_partitions_can_be_overwritten_truncated_or_skipped(table, rows):
    table.replace(rows((1, 1, "a"), (11, 1, "b")))
    table.replace(rows(), ["0"], unless_empty=True)
    assert table.count() == 2
    table.replace(rows(), ["0"])
    table.append(rows((12, 1, "c")))
    assert collect_sorted_rows(table.read()) == [(11, 1, "b"), (12, 1, "c")]
    with pytest.raises(ValueError, match="not in"):
        table.replace(rows((25, 1, "stray")), ["1"])


def test_many_small_appends_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr("ledgerloom.sources.store.MAX_PIECES", 2)
    for key in (11, 1, 2, 3):
        table.append(rows((key, 1, "a")))
    assert len(table.folders(["0"])) == 1
    assert table.count() == table.read().count() == 4


def test_only_unreferenced_folders_are_eligible_for_expiry(table, rows):
    table.replace(rows((1, 1, "a"), (11, 1, "b")))
    table.upsert(rows((1, 2, "a")))
    assert table.unused_folders() == []
    table.upsert(rows((11, 2, "b")))
    assert ["v00000001" in folder for folder in table.unused_folders()] == [True]


def test_journal_rejects_commit_based_on_stale_version(store):
    journal = Journal(store.root / "journal")
    for version in range(11):
        assert journal.length() == version
        journal.add({"number": version})
    with pytest.raises(FileExistsError):
        journal.add({"number": -1}, after=10)
    assert journal.read() == {"number": 10}
