"""Ranking, top-N and exact quantile operators that never sort a whole group in one task."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.sql import with_columns, to_aliased_columns, select_columns
from ledgerloom.operators.frames import unpivot_numeric
from ledgerloom.session import checkpoint

SortOrder = Sequence[Column | str]


def with_row_number(
    df: DataFrame, order: SortOrder, by: Sequence[str] = (), few_groups: bool = False
) -> DataFrame:
    """Add `position`, the 1-based row number within each group by `order`, and `group_size`.

    Range partitioning splits large groups across partitions, and each segment of a group is offset
    by the sizes of the preceding segments. `order` must end in a unique tie-breaker, which also
    lets long runs of equal values be split; `by` must not be null. The last stage of `df` runs
    twice because Spark samples it to determine the range bounds.

    Set `few_groups` if the number of groups is fixed by the code rather than the data. There is
    then at most one segment per group plus one per partition, so the offsets are safe to broadcast.
    """
    partitioned_df = df.repartitionByRange(*by, *order).sortWithinPartitions(
        *by, *order
    )
    # Range bounds come from a sample, so checkpoint to fix the partitioning before counting.
    partitioned_df = checkpoint(
        with_columns(
            partitioned_df,
            _group=f"struct({', '.join(by)})" if by else "0",
            _range="spark_partition_id()",
            _row="monotonically_increasing_id()",
        )
    )
    segments_df = partitioned_df.groupBy("_group", "_range").agg(
        *to_aliased_columns(size="count(*)", last="max(_row)")
    )
    offsets_df = select_columns(
        segments_df,
        "_group",
        "_range",
        _shift="sum(size) OVER (PARTITION BY _group ORDER BY _range) - last",
        group_size="sum(size) OVER (PARTITION BY _group)",
    )
    if few_groups or not by:
        offsets_df = F.broadcast(offsets_df)
    numbered_df = with_columns(
        partitioned_df.join(offsets_df, ["_group", "_range"]), position="_row + _shift"
    )
    return numbered_df.drop("_group", "_range", "_row", "_shift")


def top_n_rows(
    df: DataFrame, order: SortOrder, count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `count` rows overall or per group, with their 1-based `position`.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    if not by:
        df = df.orderBy(*order).limit(count)
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= count)


def mean_percentile_rank(
    df: DataFrame, key: str, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each key's mean `percentile` (0..100) across `columns`; ties get their average rank.

    Each value is ranked twice, breaking ties by ascending and by descending key. The mean of the
    two positions is the tie's average rank, so tied rows never need to be in the same partition.
    `by` must define a small, fixed number of groups, which are ranked separately.
    """
    structs = ", ".join(
        f"struct({column} AS _value, {ascending} AS _ascending)"
        for column in columns
        for ascending in ("true", "false")
    )
    exploded_df = df.selectExpr(
        *by, key, f"posexplode(array({structs})) AS (_ranking, _entry)"
    )
    order = ["_value", F.expr(f"if(_ascending, {key}, NULL)"), F.desc(key)]
    ranked_df = with_row_number(
        exploded_df.select(*by, key, "_ranking", "_entry.*"),
        order,
        [*by, "_ranking"],
        few_groups=True,
    )
    return ranked_df.groupBy(key, *by).agg(
        *to_aliased_columns(percentile="100 * sum(position) / sum(group_size)")
    )


def quantile(column: str, probability: float) -> str:
    """Build a SQL aggregate for the exact, linearly interpolated quantile of numbered rows.

    The rows must have been numbered in `column` order by `with_row_number`.
    """
    adjacent_filter = (
        f"FILTER (WHERE abs(position - 1 - (group_size - 1) * {probability}) < 1)"
    )
    weight = f"double((max(group_size) - 1) * {probability} % 1)"
    return f"(min({column}) {adjacent_filter} + (max({column}) {adjacent_filter} - min({column}) {adjacent_filter}) * {weight})"


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    tie_breaker: str,
    by: Sequence[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Compute the named quantiles and the count `n` of the non-null values in each group.

    Avoids Spark's exact `percentile`, which collects all distinct values of a group in one task.
    """
    non_null_df = df.filter(f"{column} IS NOT NULL").select(*by, column, tie_breaker)
    numbered_df = with_row_number(non_null_df, [column, tie_breaker], by, few_groups)
    quantiles = {
        name: quantile(column, probability)
        for name, probability in probabilities.items()
    }
    return numbered_df.groupBy(*by).agg(*to_aliased_columns(n="count(*)", **quantiles))


def column_medians(
    df: DataFrame, columns: Iterable[str], tie_breaker: str
) -> DataFrame:
    """Return a row of `metric` and exact `median` for each column that has non-null values."""
    unpivoted_df = unpivot_numeric(df, [tie_breaker], columns)
    probabilities = {"median": 0.5}
    medians_df = exact_quantiles(
        unpivoted_df, "value", probabilities, tie_breaker, ["metric"], few_groups=True
    )
    return medians_df.drop("n")
