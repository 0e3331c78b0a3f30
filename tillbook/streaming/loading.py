"""Streaming ingestion of files and invoice lines with exactly-once semantics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.jobs.loading import load_files
from tillbook.operators.frames import distinct_days, sorted_distinct
from tillbook.operators.skew import Lookup
from tillbook.schema import DELIVERED_LINES_SCHEMA
from tillbook.sources.files import Files
from tillbook.sources.landing import Landing, ShopFolders, Source, stream_shop_files
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.batches import start_foreach_batch


def start_file_loader(
    source: Source,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a query that appends incoming daily files to the fact table.

    Rejected files are recorded in the load history. Each micro-batch reads its files directly,
    without listing directories.
    """
    fact_table = warehouse.fact_table()
    date_formats = Landing.of(source).date_formats
    file_stream = stream_shop_files(warehouse.spark, source, files_per_batch)

    def load_batch(batch_df: DataFrame, change_id: str) -> None:
        if not fact_table.has_applied(change_id):
            files = (
                Files(batch_df, file_stream.root)
                if file_stream.root
                else Files.in_archive(batch_df)
            )
            load_files(ShopFolders.of(files), fact_table, change_id, date_formats)

    return start_foreach_batch(
        file_stream.rows, warehouse, "file_loader", load_batch, every
    )


def first_deliveries_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of deduplicated raw rows, partitioned by file date."""
    return warehouse.table("first_deliveries", DELIVERED_LINES_SCHEMA, "file_date")


def start_redelivery_filter(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates raw rows and appends them to ``first_deliveries``.

    A duplicate is an identical row from the same position in the same file. The output table serves
    as the state: each micro-batch is compared only with stored rows from the same source files.
    """
    table = first_deliveries_table(warehouse)

    def append_new_rows(batch_df: DataFrame, change_id: str) -> None:
        if table.has_applied(change_id):
            return
        file_keys = ("file_date", "source_file")
        file_counts = Lookup.of(batch_df.groupBy(*file_keys).count(), *file_keys)
        existing_df = file_counts.join_to(
            table.read(distinct_days(file_counts.rows, "file_date")), "semi"
        )
        row_count = (
            file_counts.rows.agg(F.zeroifnull(F.sum("count"))).first()[0]
            + existing_df.count()
        )
        new_df = sorted_distinct(batch_df, file_keys, row_count, unless_in=existing_df)
        table.append(new_df, change_id, arranged=True)

    return start_foreach_batch(
        lines, warehouse, "redelivery_filter", append_new_rows, every
    )
