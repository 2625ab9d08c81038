"""Helpers to run reference SQL in DuckDB and compare results regardless of row order."""

import math
from decimal import Decimal
from functools import partial
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from ledgerloom.sources.store import Store

Rows = list[dict]


def run_sql(sql: str, data_dir: str) -> Rows:
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def published(store: Store, name: str) -> pd.DataFrame:
    """Read a published result from its files without Spark, as a downstream consumer would."""
    readers = {
        ".csv": pd.read_csv,
        ".json": partial(pd.read_json, lines=True),
        ".parquet": pd.read_parquet,
    }
    files = Path(store.root.path, "published", name).glob("part-*")
    parts = (readers[file.suffix](file) for file in files)
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def _values_match(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_match(left[k], right[k]) for k in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9)
    return left == right


def _sort_key(row: dict) -> tuple:
    """Return a sort key with exact columns first, so floating-point error can't reorder rows."""
    values = [row[name] for name in sorted(row)]
    inexact_types = (float, Decimal, dict, list)
    exact_values = [
        repr(value) for value in values if not isinstance(value, inexact_types)
    ]
    return exact_values, [
        f"{float(v) + 0.0:.6e}" for v in values if isinstance(v, float | Decimal)
    ]


def differences(actual: Rows, expected: Rows) -> list[str]:
    diffs = (
        [f"{len(actual)} rows, not {len(expected)}"]
        if len(actual) != len(expected)
        else []
    )
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if not _values_match(left, right):
            columns = [
                n
                for n in left | right
                if not _values_match(left.get(n, ...), right.get(n, ...))
            ]
            details = ", ".join(
                f"{n} is {left.get(n)!r}, not {right.get(n)!r}" for n in columns
            )
            diffs.append(f"{details} in {left}")
    return diffs


def assert_same_rows(actual: DataFrame | Rows, expected: DataFrame | Rows) -> None:
    actual, expected = (
        r if isinstance(r, list) else collect_rows(r) for r in (actual, expected)
    )
    diffs = differences(actual, expected)
    assert not diffs, f"{len(diffs)} differences:\n" + "\n".join(diffs[:5])
