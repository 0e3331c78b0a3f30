"""Sessionize a stream of sales into customer visits.

Without a watermark, Spark's session windows would re-emit every visit with each micro-batch.
Instead, each batch recomputes only the visits that its sales could start, extend or merge.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import utc_day
from tillbook.operators.customers import (
    VISIT_GAP,
    customer_sales,
    merge_visits,
    visit_fragments,
)
from tillbook.operators.skew import Lookup
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.batches import start_foreach_batch

_FRAGMENTS_SCHEMA = (
    "customer_id string, slot bigint, invoice_no string, first_ts timestamp, last_ts timestamp,"
    " line_count bigint, total_amount double, invoice_date date"
)
_VISITS_SCHEMA = (
    "customer_id string, visit_start timestamp, visit_end timestamp, line_count bigint,"
    " invoice_count bigint, total_amount double, visit_date date"
)


def visits_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the visits table, with one row per visit, partitioned by start date."""
    return warehouse.table("visits", _VISITS_SCHEMA, "visit_date")


def start_customer_visits(
    fact: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that incrementally updates the visits table from a stream of fact rows."""
    fragments = warehouse.table("visit_fragments", _FRAGMENTS_SCHEMA, "invoice_date")
    visits = visits_table(warehouse)

    def update_visits(batch_df: DataFrame, change_id: str) -> None:
        if not fragments.append(visit_fragments(batch_df), change_id).row_count:
            return
        visits.recover()
        time_ranges = _affected_time_ranges(batch_df, visits.read())
        days = _overlapping_days(time_ranges.rows, fragments.partitions())
        affected_df = time_ranges.join_to(fragments.read(days)).where(
            "first_ts BETWEEN since AND until"
        )
        recomputed_df = merge_visits(affected_df).withColumn(
            "visit_date", utc_day("visit_start")
        )
        unchanged_df = time_ranges.join_to(visits.read(days), "left").where(
            "since IS NULL OR visit_start NOT BETWEEN since AND until"
        )
        visits.rewrite(
            unchanged_df.drop("since", "until").unionByName(recomputed_df), days
        )

    # Prune columns on the stream itself, since a micro-batch is read with all of its columns.
    sales_df = customer_sales(fact).select(
        "customer_id", "invoice_no", "invoice_ts", "sales_amount"
    )
    return start_foreach_batch(sales_df, warehouse, "visits", update_visits, every)


def _affected_time_ranges(batch_df: DataFrame, visits_df: DataFrame) -> Lookup:
    """Return each customer's time range covering new sales and visits within ``VISIT_GAP``."""
    batch_ranges = Lookup.of(
        _customer_time_ranges(batch_df, "invoice_ts", "invoice_ts"), "customer_id"
    )
    gap = F.lit(VISIT_GAP)
    # This lower bound lets the scan use file statistics to skip visits that ended earlier.
    min_visit_end = batch_ranges.rows.agg(F.min("since") - gap).scalar()
    affected_df = (
        batch_ranges.join_to(visits_df.where(F.col("visit_end") >= min_visit_end))
        .where(F.col("visit_end") >= F.col("since") - gap)
        .where(F.col("visit_start") <= F.col("until") + gap)
    )
    ranges_df = affected_df.select("customer_id", "visit_start", "visit_end").union(
        batch_ranges.rows
    )
    return Lookup.of(
        _customer_time_ranges(ranges_df, "visit_start", "visit_end"), "customer_id"
    )


def _customer_time_ranges(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    return df.groupBy("customer_id").agg(
        F.min(start_col).alias("since"), F.max(end_col).alias("until")
    )


def _overlapping_days(ranges_df: DataFrame, days: list[date]) -> list[date]:
    """Return the ``days`` that overlap at least one time range.

    Only the longest range for each start date is collected to the driver.
    """
    date_ranges = (
        ranges_df.groupBy(utc_day("since")).agg(F.max(utc_day("until"))).collect()
    )
    return [
        day for day in days if any(start <= day <= end for start, end in date_ranges)
    ]
