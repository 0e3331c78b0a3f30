"""Checkpoint intermediate results to storage that survives executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillbook.filesystem import FileSystem, OwnFolder
from tillbook.session import task_count

CheckpointFn = Callable[[DataFrame], DataFrame]

_FOLDER_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session, where every task sees the same disk, may do without the setting.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            sc.setCheckpointDir(configured_dir or _local_folder(spark))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted on application exit, and return its path."""
    folder = _create_folder(spark, purpose)
    folder.remove_at_exit()
    return folder.path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to materialize them and truncate their lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_as_table(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to a Parquet table that is deleted on application exit.

    A regular checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop,
    the number of digits in the estimate grows exponentially until query planning stalls. Reading
    back from a table resets the estimate to the table's measured size.
    """
    return _materialize_as_parquet(
        rows, create_scratch_folder(rows.sparkSession, "step")
    )


def make_table_checkpointer(row_count: int) -> CheckpointFn:
    """Wrap ``checkpoint_as_table`` with a coalesce sized for ``row_count`` to avoid small files."""
    return lambda rows: checkpoint_as_table(
        rows.coalesce(task_count(rows.sparkSession, row_count))
    )


def checkpoint_with_metrics(
    rows: DataFrame, keep: CheckpointFn = checkpoint, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` using ``keep`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    checkpointed_df = keep(rows.observe(observation, *metric_exprs))
    return checkpointed_df, observation.get


@contextmanager
def spilled(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary Parquet table for the duration of a ``with`` block.

    This enables column pruning for wide DataFrames whose consumers each need only a few columns.
    """
    folder = _create_folder(rows.sparkSession, "spill")
    try:
        yield _materialize_as_parquet(rows, folder.path)
    finally:
        folder.remove()


def _materialize_as_parquet(rows: DataFrame, empty_folder: str) -> DataFrame:
    rows.write.parquet(empty_folder, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_folder)


def _local_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    parent = f"file:{tempfile.gettempdir()}"
    folder = FileSystem(spark, parent).new_folder(parent, "tillbook")
    folder.remove_at_exit()
    return folder.path


def _create_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    parent = shared_folder(spark)
    return FileSystem(spark, parent).new_folder(parent, purpose)
