"""DataFrame reshaping helpers shared across operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.session import slice_count


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but each expression is evaluated exactly once per row.

    The optimizer inlines a projected expression into every filter that references it, so a string
    would be reparsed for each predicate. Wrapping the expressions in a generator prevents this.
    Filters on the other columns are still pushed down to the scan.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_columns = [name for name in rows.columns if name not in columns]
    output_columns = dict.fromkeys([*rows.columns, *columns])
    return rows.select(*passthrough_columns, F.inline(F.array(values))).select(
        *output_columns
    )


def explode_by_label(label: str, values: Mapping[str, Mapping[str, Column]]) -> Column:
    """Return a generator column that emits one row per key of ``values``, with its columns."""
    structs = [
        F.struct(
            F.lit(key).alias(label),
            *(value.alias(name) for name, value in columns.items())
        )
        for key, columns in values.items()
    ]
    return F.inline(F.array(*structs))


def labels(spark: SparkSession, column: str, names: Iterable[str]) -> DataFrame:
    """Return one row per name, so a report includes its fixed rows even when they have no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(names))).alias(column)
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def sorted_distinct(
    rows: DataFrame,
    order: Sequence[str],
    row_count: int,
    unless_in: DataFrame | None = None,
    place: str | None = None,
) -> DataFrame:
    """Return the distinct rows not in ``unless_in``, in balanced partitions sorted by ``order``.

    ``row_count`` estimates the total rows in both inputs. Comparison is null-safe. Unlike
    ``distinct``, the single shuffle keeps adjacent rows together, so they compress well and can be
    written without re-sorting.

    Range partitioning needs an extra scan to sample its boundaries. To avoid it, set ``place`` to a
    column with each row's approximate relative position in the sort order, in [0, 1). That column
    is overwritten with the partition ID.
    """
    columns = list(dict.fromkeys([*order, *rows.columns]))
    flagged = rows.withColumn("_wanted", F.lit(True))
    if unless_in is not None:
        flagged = flagged.unionByName(
            unless_in.select(*columns, F.lit(False).alias("_wanted"))
        )
    num_partitions = slice_count(rows.sparkSession, row_count)
    if place is None:
        partitioned = flagged.repartitionByRange(num_partitions, *columns)
    else:
        with_partition_id = flagged.withColumn(
            place, (F.col(place) * num_partitions).cast("int")
        )
        partitioned = with_partition_id.repartitionById(num_partitions, place)
    dedup_window = Window.partitionBy(*columns).orderBy("_wanted")
    return (
        partitioned.withColumn("_copy", F.row_number().over(dedup_window))
        .where("_copy = 1 AND _wanted")
        .select(*rows.columns)
    )


def distinct_days(rows: DataFrame, column: str) -> list:
    """Return a column's distinct dates, sorted. Low cardinality makes them safe to collect."""
    return sorted(day for (day,) in rows.select(column).dropna().distinct().collect())
