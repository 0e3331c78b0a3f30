"""Monitor data quality on a stream of raw invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import utc_day
from tillbook.operators.quality import hourly_quality
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.batches import start_foreach_batch

_SCHEMA = (
    "hour_start timestamp, row_count bigint, guest_rows bigint, cancelled_rows bigint,"
    " negative_quantity_rows bigint, nonpositive_price_rows bigint, bad_number_rows bigint,"
    " year int"
)


def hourly_quality_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of data quality metrics per event-time hour, partitioned by year.

    Lines without a timestamp are counted under year 0.
    """
    return warehouse.table("hourly_quality", _SCHEMA, "year")


def start_quality_monitor(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that overwrites the hourly quality table after each micro-batch.

    The complete output has just one row per hour, regardless of input volume.
    """
    table = hourly_quality_table(warehouse)
    year = F.coalesce(F.year(utc_day("hour_start")), F.lit(0))

    def write_metrics(metrics_df: DataFrame, _: str) -> None:
        table.overwrite(metrics_df.withColumn("year", year).repartition("year"))

    metrics_df = hourly_quality(lines)
    return start_foreach_batch(
        metrics_df, warehouse, "quality_monitor", write_metrics, every, "complete"
    )
