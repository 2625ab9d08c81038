"""Spark session setup, checkpointing, partition sizing and concurrent job submission."""

import math
import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ROWS_PER_TASK = 500_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults and any overrides from `settings`.

    Omit `master` under spark-submit. In local mode, shuffle partitions default to one per core.
    """
    builder = SparkSession.builder.appName("ledgerloom")
    builder = builder.config(map={**SESSION_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local_master(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def _is_local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not checkpoint_dir and not _is_local_master(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def task_count(spark: SparkSession, rows: float = 0) -> int:
    """Return the number of tasks to use for CPU-bound work.

    AQE sizes partitions by bytes alone and would coalesce such work into too few tasks. The count
    scales with `rows` and is at least the default parallelism and the shuffle partition count.
    """
    min_tasks = max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    return max(min_tasks, math.ceil(rows / ROWS_PER_TASK))


def repartition_by_key(rows: DataFrame, key: str, estimated_rows: int) -> DataFrame:
    """Repartition by `key`, using `estimated_rows` to bound the number of rows per task.

    Inputs that fit in a single task are left to AQE, which coalesces small partitions.
    """
    if estimated_rows <= ROWS_PER_TASK:
        return rows.repartition(key)
    return rows.repartition(task_count(rows.sparkSession, estimated_rows), key)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Waits for all jobs before raising a failure, so a retry never races a job that is still running.
    """
    jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(job) for job in jobs]
    return [future.result() for future in futures]
