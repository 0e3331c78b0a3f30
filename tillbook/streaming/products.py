"""Incrementally update the product table from a stream of raw invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.cleaning import drop_undated
from tillbook.sources.totals import TotalsTable
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.batches import start_foreach_batch

_SCHEMA = (
    "stock_code string, naming struct<named_at: timestamp, description: string>,"
    " first_seen timestamp, last_seen timestamp, line_count bigint"
)


def current_products(warehouse: Warehouse) -> DataFrame:
    """Return each stock code's latest description, first and last timestamps and dated line count.

    The latest description is chosen by event time, so late data cannot restore an outdated one.
    """
    products_df = _open_products_table(warehouse).read()
    return products_df.select(
        "stock_code", "naming.description", *products_df.columns[2:]
    )


def start_product_master(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts products by stock code.

    The table is the only state, and each micro-batch is merged into its existing aggregates.
    """
    updates_df = drop_undated(lines.where(F.isnotnull("stock_code"))).selectExpr(
        "stock_code",
        "if(description IS NULL, NULL, struct(invoice_ts AS named_at, description)) AS naming",
        "invoice_ts AS first_seen",
        "invoice_ts AS last_seen",
        "1L AS line_count",
    )
    return start_foreach_batch(
        updates_df,
        warehouse,
        "live_products",
        _open_products_table(warehouse).add,
        every,
    )


def _open_products_table(warehouse: Warehouse) -> TotalsTable:
    return TotalsTable.open(warehouse, "live_products", _SCHEMA, _merge_product_totals)


def _merge_product_totals(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("stock_code").agg(
        F.max("naming").alias("naming"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("line_count").alias("line_count"),
    )
