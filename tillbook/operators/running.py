"""Distributed running aggregates over groups of any size, including an entire table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.storage import checkpoint

_EARLIER, _OWN, _LATER = -1, 0, 1


def with_running(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    agg_fn: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add ``running_<c>`` and ``overall_<c>`` for each of ``columns``.

    ``running_<c>`` aggregates the group up to and including the current row, and ``overall_<c>``
    aggregates the whole group. ``order`` must be unique within a group, and ``agg_fn`` must be
    able to merge its own partial results, as ``sum`` and ``max`` can.

    A plain window would send each group to one task, so the rows are range-partitioned evenly
    instead. When a group spans partitions, each gets up to two offset rows that aggregate the
    preceding and following partitions, so a window over one partition covers the whole group.
    """
    # Range boundaries are sampled, so checkpoint to ensure both passes see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order).withColumns(
            {"_slice": F.spark_partition_id(), "_place": F.lit(_OWN)}
        )
    )
    full_window = Window.partitionBy(*by, "_slice")
    running_window = full_window.orderBy("_place", *order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        partitioned.unionByName(
            _cross_slice_offsets(partitioned, columns, by, agg_fn),
            allowMissingColumns=True,
        )
        .select(
            "*",
            *(
                agg_fn(column).over(running_window).alias(f"running_{column}")
                for column in columns
            ),
            *(
                agg_fn(column).over(full_window).alias(f"overall_{column}")
                for column in columns
            ),
        )
        .where(F.col("_place") == _OWN)
        .drop("_slice", "_place")
    )


def with_position(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global row number as ``position`` without shuffling to a single partition."""
    numbered = with_running(df.withColumn("_row", F.lit(1)), ["_row"], order)
    return numbered.select(*df.columns, F.col("running__row").alias("position"))


def _cross_slice_offsets(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    agg_fn: Callable[[str], Column],
) -> DataFrame:
    """Build offset rows that aggregate a group's preceding and following partitions.

    The windows run over subtotals, which have only one row per group and partition.
    """
    subtotals = df.groupBy(*by, "_place", "_slice").agg(
        *(agg_fn(c).alias(c) for c in columns)
    )
    window = Window.partitionBy(*by, "_place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    frames = {
        _EARLIER: window.orderBy(F.asc("_slice")),
        _LATER: window.orderBy(F.desc("_slice")),
    }
    offsets = [
        F.struct(
            F.lit(direction).alias("_place"),
            F.count("*").over(frame).alias("_slices"),
            *(agg_fn(column).over(frame).alias(column) for column in columns),
        )
        for direction, frame in frames.items()
    ]
    return (
        subtotals.select(*by, "_slice", F.array(*offsets).alias("_sides"))
        .select(*by, "_slice", F.inline("_sides"))
        .where("_slices > 0")
        .drop("_slices")
    )
