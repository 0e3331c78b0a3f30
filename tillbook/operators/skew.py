"""Joins and row replication that keep partitions balanced when keys are skewed."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tillbook.session import task_count
from tillbook.storage import CheckpointFn, checkpoint, checkpoint_with_metrics

BROADCAST_BYTES = 64 * 1024 * 1024
FEW_COPIES = 8
REPEAT_CHUNK = 10_000

_BUCKETS_PER_TASK = 4
_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampType)


@dataclass(frozen=True)
class Lookup:
    """A checkpointed table with few rows per key, and size metrics for choosing a join strategy."""

    rows: DataFrame
    keys: tuple[str, ...]
    row_count: int
    byte_count: int

    @classmethod
    def of(
        cls, rows: DataFrame, *keys: str, keep: CheckpointFn = checkpoint
    ) -> "Lookup":
        """Checkpoint ``rows`` and record the row count and estimated size in bytes."""
        checkpointed, metrics = checkpoint_with_metrics(
            rows,
            keep,
            row_count=F.count("*"),
            byte_count=F.sum(_estimate_row_bytes(rows)),
        )
        return cls(checkpointed, keys, metrics["row_count"], metrics["byte_count"] or 0)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the lookup is small enough to broadcast and the session allows broadcasts."""
        threshold = self.rows.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        return self.byte_count <= BROADCAST_BYTES and not threshold.startswith("-")

    def selecting(self, key: Column | str, *values: Column | str) -> "Lookup":
        """Project the lookup to the given, optionally aliased, columns with ``key`` as join key."""
        projected = self.rows.select(key, *values)
        return replace(self, rows=projected, keys=(projected.columns[0],))

    def join_to(
        self, rows: DataFrame, how: str = "inner", num_salts: Column | None = None
    ) -> DataFrame:
        """Join ``rows`` to this lookup: ``inner``, ``left``, ``semi`` or ``anti``.

        The lookup is broadcast if it fits. Otherwise hot keys are salted across several tasks, and
        their lookup rows are replicated for each salt. Callers that join the same rows repeatedly
        can pass the result of ``ways_for`` as ``num_salts`` to avoid recounting keys.
        """
        if self.fits_broadcast:
            return rows.join(F.broadcast(self.rows), list(self.keys), how)
        num_salts = self.ways_for(rows) if num_salts is None else num_salts
        # Salting by input partition ID splits even identical rows and is stable across retries.
        salted = rows.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
        replicated = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated.hint("merge"), [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def ways_for(self, rows: DataFrame) -> Column:
        """Return an expression for the number of salts each join key in ``rows`` needs.

        Rows are counted in a few hash buckets per task. This keeps the shuffle small regardless of
        key cardinality while still detecting hot keys.
        """
        if self.fits_broadcast:
            return F.lit(1)
        num_tasks = task_count(rows.sparkSession)
        bucket = F.pmod(F.xxhash64(*self.keys), _BUCKETS_PER_TASK * num_tasks)
        counts = dict(rows.groupBy(bucket).count().collect())
        rows_per_task = sum(counts.values()) / num_tasks
        hot_entries = (
            f"{bucket_id}, {math.ceil(n / rows_per_task)}"
            for bucket_id, n in counts.items()
            if n > rows_per_task
        )
        salts_by_bucket = F.expr(
            f"CAST(map({', '.join(hot_entries)}) AS MAP<BIGINT, INT>)"
        )
        return F.coalesce(salts_by_bucket[bucket], F.lit(1))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup table with few rows per key."""
    return Lookup.of(lookup, *keys).join_to(rows, how)


def join_lookups(
    rows: DataFrame, lookups: Sequence[Lookup], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to several lookups, measuring skew on the input, not on intermediate joins."""
    joined = rows
    for lookup in lookups:
        joined = lookup.join_to(joined, how, lookup.ways_for(rows))
    return joined


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, replacing that column with a 1-based copy index.

    Rows with small counts are exploded without a shuffle. The rest are repartitioned first, with
    very large counts split into chunks so that a single row is exploded across many tasks.
    """
    count = F.col(count_column)
    chunk_start = F.col("_first")
    low_fanout = rows.where(count.between(1, FEW_COPIES)).withColumn("_first", F.lit(1))
    high_fanout = (
        rows.where(count > FEW_COPIES)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(1), count, F.lit(REPEAT_CHUNK)))
        )
        .repartition(task_count(rows.sparkSession), *rows.columns, chunk_start)
    )
    indices = F.sequence(chunk_start, F.least(count, chunk_start + (REPEAT_CHUNK - 1)))
    return (
        low_fanout.union(high_fanout)
        .withColumn(count_column, F.explode(indices))
        .drop("_first")
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    size = F.lit(16 + 16 * len(rows.columns)).cast("bigint")
    for field in rows.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size
