"""Intermediate tables, written to the shared folder so that they survive executor loss."""

import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import get_shared_folder
from ledgerloom.sources.files import Location

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock = threading.Lock()
_saved_settings: dict[int, list[str]] = defaultdict(list)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    With concurrent threads, the last one to exit restores the original setting.
    """
    with _lock:
        _saved_settings[id(spark)].append(spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, _saved_settings[id(spark)].pop())


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique, unused location under the shared folder."""
    return Location(spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}")


def staged(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as compressed Parquet, which is deleted when the application exits.

    For large data this uses less disk than a checkpoint and allows column pruning downstream.
    Upstream shuffle files are freed as soon as the write completes.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "staged")
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(folder.path, compression="zstd")
    folder.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(folder.path)
