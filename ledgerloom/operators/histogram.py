"""Histogram helpers. Results include empty bins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import literal, to_aliased_columns, select_columns
from ledgerloom.operators.frames import create_empty_df

BIN_COLUMNS = {"bin": "int", "bin_start": "double", "bin_end": "double", "n": "bigint"}

# Relative tolerance of a few double-precision ULPs (units in the last place).
_EDGE_TOLERANCE = 1e-15


def equal_width_histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Compute an equal-width histogram of a double column; empty if it has no non-null values.

    Bins are half-open, [start, end), except the last, which is closed. `df` is scanned twice.
    """
    spark = df.sparkSession
    df = df.filter(f"{column} IS NOT NULL")
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return create_empty_df(spark, BIN_COLUMNS)
    if low == high:
        margin = max(0.5, abs(low) * _EDGE_TOLERANCE)
        low, high = low - margin, high + margin
    # Shift the origin so rounding error can't put a value on a bin edge into the previous bin.
    origin = low - _EDGE_TOLERANCE * max(abs(low), abs(high))
    bin_expr = (
        f"int(({column} - ({literal(origin)})) * {num_bins} / {literal(high - low)})"
    )
    counts_df = df.groupBy(
        *to_aliased_columns(bin=f"least({bin_expr}, {num_bins - 1})")
    ).agg(*to_aliased_columns(n="count(*)"))

    def edge_expr(index: str) -> str:
        return f"({literal(low)} * ({num_bins} - ({index})) + {literal(high)} * ({index})) / {num_bins}"

    all_bins_df = select_columns(spark.range(num_bins, numPartitions=1), bin="int(id)")
    return select_columns(
        all_bins_df.join(F.broadcast(counts_df), "bin", "left"),
        "bin",
        bin_start=edge_expr("bin"),
        bin_end=edge_expr("bin + 1"),
        n="coalesce(n, 0)",
    )


def range_count_exprs(column: str, edges: Sequence[float]) -> list[str]:
    """Return SQL aggregates that count the values in [low, high) for consecutive bin edges."""
    return [
        f"count_if({column} >= {low} AND {column} < {high})"
        for low, high in zip(edges, edges[1:])
    ]
