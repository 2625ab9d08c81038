"""Lookup joins that keep partitions balanced when the join key is skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import with_columns
from ledgerloom.operators.merge import find_skewed_keys
from ledgerloom.session import repartition_by_key, task_count

# A narrow lookup table with this many rows takes a few tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    only_crowded: bool = False,
) -> DataFrame:
    """Join `df` on a salted key with a lookup table that may be too large to broadcast.

    The salt is a hash of the `spread_by` column. Each lookup row is replicated only to the salts
    that its key actually uses, so rare keys add no overhead. `df` is scanned twice.

    If most keys have several rows, this approaches one lookup copy per row. With `only_crowded`,
    key counts are computed eagerly and only skewed keys are salted.
    """
    num_salts = 4 * task_count(df.sparkSession)
    if only_crowded:
        skewed_keys = find_skewed_keys(df, key)
        if not skewed_keys:
            return df.join(lookup_df, key, how)
        salts_per_key = (
            F.when(F.col(key).isin(skewed_keys), num_salts).otherwise(1).cast("bigint")
        )
        df = df.withColumn(
            "_salt", F.pmod(F.expr(f"xxhash64({spread_by})"), salts_per_key)
        )
        salted_lookup_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
        )
        return df.join(salted_lookup_df, [key, "_salt"], how).drop("_salt")
    df = with_columns(df, _salt=f"pmod(xxhash64({spread_by}), {num_salts})")
    salted_lookup_df = df.select(key, "_salt").distinct().join(lookup_df, key)
    return df.join(salted_lookup_df, [key, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    num_lookup_rows: int,
    key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a narrow lookup table if it is small enough; otherwise use a salted join."""
    if num_lookup_rows <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, spread_by, how)


def repartitioned_join(
    df: DataFrame, lookup_df: DataFrame, key: str, num_rows: int
) -> DataFrame:
    """Join about `num_rows` rows, a few per key, with a narrow lookup in bounded-size partitions.

    Downstream operations on the same key reuse the partitioning. Both sides are repartitioned,
    since Spark would otherwise shuffle `df` to match the lookup's partition count, however low.
    """
    return repartition_by_key(df, key, num_rows).join(
        repartition_by_key(lookup_df, key, num_rows).hint("shuffle_hash"), key
    )
