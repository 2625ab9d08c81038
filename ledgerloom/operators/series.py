"""Time-series windows and aggregates over each symbol's statement rows.

These windows run after restatements and duplicates have been reduced to one row per symbol and
period, so partition size depends on the length of a symbol's history, not its raw row count. The
windows and subsequent aggregations by symbol share one shuffle.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from ledgerloom.functions.numeric import percent, percent_change, safe_divide
from ledgerloom.functions.periods import TIME_ORDER
from ledgerloom.functions.sql import with_columns, to_aliased_columns

OVER_SYMBOL = "OVER (PARTITION BY symbol)"
_TIME_WINDOW_SPEC = f"PARTITION BY symbol ORDER BY {', '.join(TIME_ORDER)}"
OVER_TIME = f"OVER ({_TIME_WINDOW_SPEC})"
OVER_CUMULATIVE = f"OVER ({_TIME_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"


def with_time_position(rows: DataFrame) -> DataFrame:
    """Add `position` (1 for a symbol's earliest row) and `age` (0 for its latest row)."""
    rows = with_columns(rows, position=f"row_number() {OVER_TIME}")
    return with_columns(rows, age=f"int(count(*) {OVER_SYMBOL}) - position")


def aggregate_by_symbol(rows: DataFrame, /, **aggregates: str) -> DataFrame:
    """Group by symbol and compute the named SQL aggregates."""
    return rows.groupBy("symbol").agg(*to_aliased_columns(**aggregates))


def with_sales_growth(rows: DataFrame) -> DataFrame:
    """Add `growth_pct`, the change in forward-filled sales from the previous row, null after a 0.

    The two compared values are retained as `known_sales` and `previous_sales`.
    """
    rows = with_columns(rows, known_sales=f"last(sales, true) {OVER_CUMULATIVE}")
    rows = with_columns(rows, previous_sales=f"lag(known_sales) {OVER_TIME}")
    return with_columns(
        rows, growth_pct=percent_change("known_sales", "previous_sales")
    )


def known_age(column: str) -> str:
    """Build a window expression counting later non-null values, or null where `column` is null."""
    later_count = f"count({column}) {OVER_SYMBOL} - count({column}) {OVER_CUMULATIVE}"
    return f"if({column} IS NULL, NULL, {later_count})"


def latest(column: str) -> str:
    """Build a SQL aggregate for the latest non-null value by `position`."""
    return f"max_by({column}, if({column} IS NULL, NULL, position))"


def value_where(column: str, condition: str) -> str:
    """Build a SQL aggregate for the value in the single row that matches `condition`."""
    return f"max(if({condition}, {column}, NULL))"


def _slope_numerator(amount: str, where: str) -> str:
    """Build SQL for 2 * sum(amount * centred position) as an exact decimal. Nulls count as 0."""
    filter_clause = f"FILTER (WHERE {where})"
    endpoint_sum = f"(min(position) {filter_clause} + max(position) {filter_clause})"
    return f"coalesce(2 * sum(position * {amount}) {filter_clause} - {endpoint_sum} * sum({amount}) {filter_clause}, 0)"


def slope(amount: str, where: str = "true") -> str:
    """Build a SQL aggregate for the least-squares slope of `amount` over consecutive positions.

    Unlike `regr_slope` it is exact, so equal slopes tie and a constant series has slope 0.
    """
    n = f"count_if({where})"
    return safe_divide(
        f"6 * {_slope_numerator(amount, where)}", f"{n} * (pow({n}, 2) - 1)"
    )


def slope_percent(amount: str) -> str:
    """Build a SQL aggregate for `slope` as a percentage of the mean amount (0 if the mean is 0)."""
    slope_pct = percent(
        f"6 * {_slope_numerator(amount, 'true')}",
        f"(count(*) * count(*) - 1) * sum({amount})",
    )
    return f"coalesce({slope_pct}, 0)"


def outer_join_on_symbol(summary_dfs: Iterable[DataFrame]) -> DataFrame:
    """Full outer join DataFrames that each have one row per symbol."""
    return reduce(lambda left, right: left.join(right, "symbol", "full"), summary_dfs)


def means_per_symbol(
    rows: DataFrame, columns: Mapping[str, str], ordered: bool = False
) -> DataFrame:
    """Compute per-symbol means, with `columns` mapping output names to input columns.

    Summing in time order gives identical histories bitwise-identical means, so later steps can
    deduplicate such symbols into one point. Set `ordered` if each symbol's rows are already in one
    partition and sorted by time.
    """
    if not ordered:
        rows = rows.repartition("symbol").sortWithinPartitions("symbol", *TIME_ORDER)
    return aggregate_by_symbol(
        rows, **{name: f"avg(double({c}))" for name, c in columns.items()}
    )
