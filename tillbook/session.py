"""SparkSession defaults tuned for the jobs, and helpers that depend on the session config."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # The session time zone affects how timestamps are displayed, but never the results.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A small result may still be written to many partition folders, each of which adds overhead.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Unlike legacy INT96, this type has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Prevent long-running streams from accumulating checkpoints from past micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MIN_ROWS_PER_TASK = 200_000
MIN_ROWS_PER_SLICE = 25_000
# Sorting this many full rows takes about 130 MB per task.
MAX_ROWS_PER_SLICE = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``spark-submit`` may supply the master."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def task_count(spark: SparkSession, row_count: int | None = None) -> int:
    """Return the number of tasks for work that is expensive relative to its input size.

    Defaults to the shuffle partition count, which a known ``row_count`` may lower. The result is
    always at least one task per core.
    """
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if row_count is not None:
        num_tasks = min(num_tasks, row_count // MIN_ROWS_PER_TASK)
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def slice_count(
    spark: SparkSession, row_count: int, max_rows: int | None = None
) -> int:
    """Return the number of slices to use when a task must hold a whole slice in memory.

    The count grows with ``row_count`` to bound slice size, regardless of the shuffle setting.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_SLICE
    )
    return max(1, parallelism, math.ceil(row_count / (max_rows or MAX_ROWS_PER_SLICE)))


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with config overrides, leaving the original session unaffected."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        # Cluster configs left over from a builder have no effect and cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
