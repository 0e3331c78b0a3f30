"""Helpers for inspecting which columns a job shuffles."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tillbook.sources.partitioned import PartitionedTable


def shuffles_of(rows: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan of ``rows``."""
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@contextmanager
def table_writes(describe=shuffles_of) -> Iterator[list]:
    """Capture ``describe(df)`` for each DataFrame written to a partitioned table in the block."""
    original_write = PartitionedTable._write
    captured = []

    def spy_write(table: PartitionedTable, rows: DataFrame, *args) -> dict:
        captured.append(describe(rows))
        return original_write(table, rows, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PartitionedTable, "_write", spy_write)
        yield captured


@contextmanager
def checkpoints() -> Iterator[list]:
    """Capture the shuffles upstream of each checkpoint created in the block."""
    original_checkpoint = ClassicDataFrame.checkpoint
    captured = []

    def spy_checkpoint(rows: DataFrame) -> DataFrame:
        captured.append(shuffles_of(rows))
        return original_checkpoint(rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "checkpoint", spy_checkpoint)
        yield captured
