"""Incrementally update the daily sales mart by country from a stream of raw invoice lines.

Exact distinct counts require every invoice and customer seen so far, regardless of age. Spark keeps
them in its on-disk state store and looks up only the keys in each micro-batch. The first occurrence
of a key increments its count and each sale adds to the sums, so no day is ever re-aggregated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.cleaning import positive_sales
from tillbook.operators.frames import union_batches
from tillbook.operators.validation import loadable_rows
from tillbook.sources.warehouse import Warehouse
from tillbook.storage import checkpoint_with_metrics
from tillbook.streaming.batches import start_foreach_batch

MART_NAME = "live_daily_summary"

_GROUP_KEYS = ["invoice_date", "country"]


def start_daily_summary(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each micro-batch's updated rows into ``live_daily_summary``.

    The rows hold running totals rather than deltas, so replaying a batch is idempotent.
    """
    mart = warehouse.daily_summary_table(MART_NAME)

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        updates_df, metrics = checkpoint_with_metrics(
            batch_df, days=F.collect_set(F.col("invoice_date").cast("string"))
        )
        mart.recover()
        unchanged_df = mart.read(metrics["days"]).join(updates_df, _GROUP_KEYS, "anti")
        mart.rewrite(unchanged_df.unionByName(updates_df), metrics["days"])

    totals_df = _running_totals(positive_sales(loadable_rows(lines)))
    return start_foreach_batch(
        totals_df, warehouse, MART_NAME, upsert_batch, every, "update"
    )


def _running_totals(sales_df: DataFrame) -> DataFrame:
    ids_df = sales_df.unpivot(
        _GROUP_KEYS, ["invoice_no", "customer_id"], "kind", "value"
    )
    distinct_ids_df = ids_df.where(F.isnotnull("value")).dropDuplicates()
    amounts_df = sales_df.select(
        *_GROUP_KEYS, "sales_amount", F.col("quantity").cast("decimal(20, 0)")
    )
    return (
        union_batches(amounts_df, distinct_ids_df)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("sales_amount").alias("total_sales_amount"),
            F.sum("quantity").try_cast("bigint").alias("total_quantity"),
            F.count_if(F.col("kind") == "invoice_no").alias("transaction_count"),
            F.count_if(F.col("kind") == "customer_id").alias("unique_customers"),
        )
    )
