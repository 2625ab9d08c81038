"""Write exports as SQL dumps, and extract them from dumps by parsing INSERT statements."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.cells import WHITESPACE_PATTERN, trim_whitespace
from ledgerloom.functions.sql import with_columns, literal, select_columns
from ledgerloom.operators.frames import count_by_value, create_empty_df, union_all
from ledgerloom.schemas import COMPANIES, EXPORT_NAMES, EXPORTS, Export
from ledgerloom.session import checkpoint, run_concurrently, task_count
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.raw import (
    sort_in_delivery_order,
    with_entry_numbers,
    with_file_position,
    write_raw_layer,
)
from ledgerloom.sources.store import Store, TableSpec

# Possessive quantifiers prevent backtracking, so matching is linear and cannot overflow the stack.
_WHITESPACE = f"{WHITESPACE_PATTERN}*+"
_QUOTED = r"""(?:'(?:[^'\\]++|\\.|'')*+'|"(?:[^"\\]++|\\.|"")*+")"""
_VALUE = rf"""(?:{_QUOTED}|[^ \t\r\n,()'";]++)"""
_TUPLE = rf"\({_WHITESPACE}(?:{_VALUE}{_WHITESPACE}(?:,{_WHITESPACE}{_VALUE}{_WHITESPACE})*+)?+\)"
_PARENTHESISED = rf"""\((?:[^'")]++|{_QUOTED})*+\)"""
_NAME = r"""(?:`[^`,'"()]++`|"[^`,'"()]++"|[^ \t\r\n`,'"()]++)"""
_NAMES = f"{_WHITESPACE}{_NAME}{_WHITESPACE}(?:,{_WHITESPACE}{_NAME}{_WHITESPACE})*+"
_BARE_NAME = r'[^`", \t\r\n](?:[^`",]*[^`", \t\r\n])?'
_UP_TO_SEMICOLON = f"""INSERT INTO(?:[^'";]++|{_QUOTED})*+"""
_INSERT_HEADER = rf"^INSERT INTO\b{_WHITESPACE}(?=\w|`\w++`)`?(\w++)`?{_WHITESPACE}(?:\(({_NAMES})\))?{_WHITESPACE}(?i:VALUES)"
_WELL_FORMED = rf"(?s){_INSERT_HEADER}{_WHITESPACE}{_TUPLE}(?:{_WHITESPACE},{_WHITESPACE}{_TUPLE})*+{_WHITESPACE};\z"

STATEMENT_COLUMNS = {
    "table_name": "string",
    "source_id": "bigint",
    "statement": "string",
}
SKIPPED_STATEMENTS = TableSpec(
    "rejected",
    "dump_statements",
    {
        "dump_id": "bigint",
        "statement_no": "int",
        "table_name": "string",
        "fault": "string",
    },
)


def dump_table_spec(export: Export) -> TableSpec:
    """Return the spec of the text table that stores an export's INSERT statements."""
    return TableSpec("dump", export.name, {"statement": "string"}, file_format="text")


def build_insert_statements(df: DataFrame, export: Export) -> DataFrame:
    """Build one INSERT statement per row, quoting every non-null value so that it round-trips."""
    quote, backslash = literal("'"), literal("\\")

    def to_sql_literal(column: str) -> str:
        escaped = f"replace(string({column}), {backslash}, repeat({backslash}, 2))"
        escaped = f"replace({escaped}, {quote}, repeat({quote}, 2))"
        return f"coalesce({quote} || {escaped} || {quote}, 'NULL')"

    if export is COMPANIES:
        df = with_columns(df, symbol=trim_whitespace("symbol"))
    column_list = ", ".join(f"`{name}`" for name in export.source_columns)
    prefix = literal(f"INSERT INTO `{export.name}` ({column_list}) VALUES (")
    values = ", ".join(map(to_sql_literal, export.source_columns))
    return select_columns(
        df,
        table_name=literal(export.name),
        source_id=export.entry_column,
        statement=f"{prefix} || concat_ws(', ', {values}) || ');'",
    )


def export_dump(store: Store, delivery: Delivery) -> DataFrame:
    """Write each delivered export as text files under `dump/`, and return all statements."""
    dumps = {
        export: build_insert_statements(delivery.read(export), export)
        for export in EXPORTS
        if delivery.has(export)
    }
    write_jobs = (
        partial(store.plain_folder(dump_table_spec(e)).replace, df)
        for e, df in dumps.items()
    )
    row_counts = run_concurrently(store.spark, write_jobs)
    store.report(
        "sql_dump_export",
        rows={export.name: count for export, count in zip(dumps, row_counts)},
        absent=[export.name for export in EXPORTS if export not in dumps],
    )
    return union_all([create_empty_df(store.spark, STATEMENT_COLUMNS), *dumps.values()])


def read_dump_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each dump file as one row for `extract_dumps`, assigning ids in path order."""
    files_df = with_file_position(spark.read.text(paths, wholetext=True))
    return select_columns(files_df, dump_id="_file + 1", sql_text="value")


def _extract_all_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s){pattern}"), 0)


def parse_insert_statements(dumps: DataFrame) -> DataFrame:
    """Return one row per INSERT, with its `tuples` as text or its rejection reason in `fault`.

    Only splitting into statements needs a whole dump. The statements are then repartitioned, so
    that one large dump does not cause a straggler task.
    """
    # An unterminated statement consumes the rest of the dump.
    matches = _extract_all_matches("sql_text", f"{_UP_TO_SEMICOLON}(?:;|.*+)")
    statements = dumps.select("dump_id", F.posexplode(matches).alias("index", "text"))
    statements = statements.repartition(
        task_count(dumps.sparkSession), "dump_id", "index"
    )

    text = F.col("text")
    table_name = F.regexp_extract(text, _INSERT_HEADER, 1)
    column_list = F.nullif(F.regexp_extract(text, _INSERT_HEADER, 2), F.lit(""))
    tuples = _extract_all_matches(
        F.regexp_extract(text, f"(?s){_INSERT_HEADER}(.*+)", 3), _PARENTHESISED
    )
    rejection_reason = (
        F.when(
            text.rlike(_WELL_FORMED),
            F.when(~table_name.isin(*EXPORT_NAMES), "other_table"),
        )
        .when(text.rlike(rf"(?s)^{_UP_TO_SEMICOLON};\z"), "malformed")
        .otherwise("unterminated")
    )
    return statements.withColumn("fault", rejection_reason).select(
        "dump_id",
        F.expr("index + 1 AS statement_no"),
        table_name.alias("table_name"),
        "fault",
        _extract_all_matches(column_list, _BARE_NAME).alias("column_names"),
        F.when(F.isnull("fault"), tuples).alias("tuples"),
    )


def _parse_sql_literal(value: Column) -> Column:
    unquoted = value.substr(F.lit(2), F.length(value) - 2)
    unescaped = F.regexp_replace(unquoted, r"(?s)\\(.)|'(')", "$1$2")
    return F.when(value.startswith("'"), unescaped).when(
        ~value.rlike(r"(?i)^NULL\z"), value
    )


def dump_tuples(statements: DataFrame) -> DataFrame:
    """Explode valid statements into one row per tuple, numbered per dump and parsed into cells."""
    valid_df = statements.filter("fault IS NULL")
    # Window over tuple counts only, so a dump's text is not shuffled into a single partition.
    offsets = select_columns(
        select_columns(valid_df, "dump_id", "statement_no", n="size(tuples)"),
        "dump_id",
        "statement_no",
        earlier="sum(n) OVER (PARTITION BY dump_id ORDER BY statement_no) - n",
    )
    tuples = valid_df.join(offsets, ["dump_id", "statement_no"]).selectExpr(
        "*", "posexplode(tuples)"
    )
    return tuples.select(
        "dump_id",
        F.expr("int(earlier + pos + 1) AS tuple_no"),
        "table_name",
        "column_names",
        F.transform(_extract_all_matches("col", _VALUE), _parse_sql_literal).alias(
            "cells"
        ),
    )


def extract_dumps(store: Store, dumps: DataFrame, numbered: bool = False) -> DataFrame:
    """Write the raw layer from SQL dumps and return the extracted tuples.

    Cells are mapped to columns by the statement's column list, falling back to position. If
    `numbered`, ids are replaced with sequence numbers in delivery order, so that later dumps and
    tuples take precedence.
    """
    statements = checkpoint(parse_insert_statements(dumps))
    tuples = dump_tuples(statements)
    if numbered:
        tuples = with_entry_numbers(tuples, dumps.select("dump_id"), "tuple_no")
    staging_table = store.table(
        TableSpec("staging", "dump_tuples", dict(tuples.dtypes), slice_by="table_name")
    )

    def build_export_df(export: Export) -> DataFrame:
        column_exprs = {
            name: f"get(cells, coalesce(int(array_position(column_names, '{name}')) - 1, {index}))"
            for index, name in enumerate(export.source_columns)
        }
        id_override = {export.entry_column: "entry"} if numbered else {}
        df = sort_in_delivery_order(
            staging_table.read([export.name]), export, "dump_id", "tuple_no"
        )
        return select_columns(df, **(column_exprs | id_override))

    def write_tables() -> dict[str, int]:
        staging_table.replace(tuples)
        return write_raw_layer(
            store, {export: build_export_df(export) for export in EXPORTS}, numbered
        )

    def write_skipped() -> dict[str, int]:
        store.table(SKIPPED_STATEMENTS).replace(statements.filter("fault IS NOT NULL"))
        return count_by_value(store.read(SKIPPED_STATEMENTS), "fault")

    row_counts, skipped_counts = run_concurrently(
        store.spark, [write_tables, write_skipped]
    )
    store.report("sql_dump_extract", rows=row_counts, skipped_statements=skipped_counts)
    return staging_table.read()
