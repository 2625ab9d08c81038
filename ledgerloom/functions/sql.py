"""Helpers for building SQL expressions and applying them to DataFrames."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for `select` and `agg`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, preserving the order of existing ones."""
    existing_columns = [
        (
            f"{expressions.pop(name)} AS {quote_identifier(name)}"
            if name in expressions
            else quote_identifier(name)
        )
        for name in rows.columns
    ]
    return select_columns(rows, *existing_columns, **expressions)


def select_columns(rows: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select the `kept` columns, followed by the named expressions."""
    aliased_exprs = (
        f"{sql} AS {quote_identifier(name)}" for name, sql in expressions.items()
    )
    return rows.selectExpr(*kept, *aliased_exprs)


def literal(value: str | float | date | None) -> str:
    """Render a Python value as a SQL literal. Floats become doubles, not decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def is_in(value: str, constants: Iterable[str]) -> str:
    return f"({value} IN ({', '.join(map(literal, constants))}))"


def case_when(branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression from a condition-to-result mapping. The first match is used."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches.items()
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def lookup(key: str, mapping: Mapping, default: str | float | None = None) -> str:
    """Build a CASE expression that looks up `key` in a small mapping of constants."""
    branches = {
        f"{key} = {literal(name)}": literal(value) for name, value in mapping.items()
    }
    return case_when(branches, literal(default))


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that explodes a row into one row per record; records map column names to SQL."""
    structs = (
        "struct("
        + ", ".join(f"{sql} AS `{name}`" for name, sql in record.items())
        + ")"
        for record in records
    )
    return f"inline(array({', '.join(structs)}))"
