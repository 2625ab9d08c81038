"""Shared helpers for creating and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.sql import explode_records, literal, select_columns
from ledgerloom.schemas import Columns


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select exactly the schema's columns, in order, and cast them to its types."""
    return select_columns(
        df, **{name: f"CAST(`{name}` AS {dtype})" for name, dtype in schema.items()}
    )


def create_empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimiser can recognise and prune from the plan."""
    null_exprs = {name: f"CAST(NULL AS {dtype})" for name, dtype in schema.items()}
    return select_columns(spark.range(1), **null_exprs).limit(0)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: Columns
) -> DataFrame:
    """Create a small DataFrame of known size from local rows, without starting Python workers."""
    if not rows:
        return create_empty_df(spark, schema)
    table = pa.table(dict(zip(schema, map(list, zip(*rows)))))
    return conform_to_schema(spark.createDataFrame(table), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_numeric(
    df: DataFrame,
    keys: Sequence[str],
    columns: Iterable[str],
    name: str = "metric",
    value: str = "value",
) -> DataFrame:
    """Unpivot numeric columns to long format, casting values to double and keeping nulls."""
    records = (
        {name: literal(column), value: f"double({column})"} for column in columns
    )
    return df.selectExpr(*keys, explode_records(records))


def with_totals(df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row using a scalar subquery."""
    totals_struct = totals_df.select(F.struct(*totals_df.columns)).scalar()
    return df.withColumn("_totals", totals_struct).selectExpr(
        "* EXCEPT (_totals)", "_totals.*"
    )


def count_by_value(df: DataFrame, column: str) -> dict:
    """Collect row counts per value of a low-cardinality column, for reporting."""
    return dict(sorted(df.groupBy(column).count().collect()))
