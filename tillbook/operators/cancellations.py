"""Reconcile cancellations, which cleaning drops, with the sales they reverse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_day
from tillbook.functions.money import exact_sum
from tillbook.functions.values import is_cancellation
from tillbook.operators.cleaning import (
    coerce_numeric,
    coerce_timestamp,
    drop_incomplete,
    exclude_cancellations,
    normalize_customer_id,
    select_cancellations,
    with_sales_amount,
)
from tillbook.operators.frames import union_batches
from tillbook.operators.running import with_running
from tillbook.operators.skew import join_lookup
from tillbook.storage import checkpoint

_CUSTOMER_PRODUCT_KEY = ("customer_id", "stock_code")
_EVENT_KEY = (*_CUSTOMER_PRODUCT_KEY, "invoice_ts")


def match_cancellations(lines: DataFrame) -> DataFrame:
    """As-of join each cancellation line to the customer's latest purchase of the same product.

    Ties are broken by highest invoice number, then highest quantity. Purchases and cancellations
    are merged into one timeline and the latest purchase is forward-filled, which avoids joining
    each cancellation to all of a customer's purchases.
    """
    normalized = normalize_customer_id(
        lines.where(F.isnotnull("invoice_no")), on_error="null"
    )
    columns = ("source_file", "line_no", "invoice_no", "quantity", *_EVENT_KEY)
    cancellations = checkpoint(
        _lines_with_quantity_and_time(select_cancellations(normalized)).select(*columns)
    )
    cancellation_events = cancellations.select(*_EVENT_KEY).dropna()

    cancelled_keys = cancellation_events.select(*_CUSTOMER_PRODUCT_KEY).distinct()
    candidates = exclude_cancellations(normalized).dropna(subset=_CUSTOMER_PRODUCT_KEY)
    candidates = candidates.select("invoice_no", "quantity", *_EVENT_KEY)
    purchases = _lines_with_quantity_and_time(
        join_lookup(candidates, cancelled_keys, _CUSTOMER_PRODUCT_KEY, "semi")
    )
    sale = F.struct("invoice_ts", "invoice_no", "quantity").alias("sale")
    timeline = (
        union_batches(
            purchases.where("quantity > 0").select(*_EVENT_KEY, sale),
            cancellation_events,
        )
        .groupBy(*_EVENT_KEY)
        .agg(F.max("sale").alias("sale"), F.bool_or(F.isnull("sale")).alias("is_asked"))
    )
    forward_filled = with_running(
        timeline, ["sale"], ["invoice_ts"], _CUSTOMER_PRODUCT_KEY, F.max
    )
    latest_sales = forward_filled.where("is_asked").select(
        *_EVENT_KEY,
        F.col("running_sale.invoice_no").alias("sale_invoice_no"),
        F.col("running_sale.invoice_ts").alias("sale_ts"),
        F.col("running_sale.quantity").alias("sale_quantity"),
    )
    return join_lookup(cancellations, latest_sales, _EVENT_KEY, "left").select(
        "source_file",
        "line_no",
        "invoice_no",
        "stock_code",
        F.col("invoice_ts").alias("cancelled_ts"),
        "sale_invoice_no",
        "sale_ts",
        "sale_quantity",
        (F.abs("quantity") > F.col("sale_quantity")).alias("exceeds_sale"),
    )


def net_sales_by_day_country(lines: DataFrame) -> DataFrame:
    """Subtract cancellations from gross sales on the cancellation date. Net may be negative."""
    gross_amount = exact_sum("if(cancelled, 0, sales_amount)")
    cancelled_amount = exact_sum("if(cancelled, abs(sales_amount), 0)")
    return (
        lines.transform(coerce_numeric)
        .transform(coerce_timestamp)
        .transform(drop_incomplete)
        .transform(with_sales_amount)
        .withColumn("cancelled", is_cancellation())
        .where("cancelled OR sales_amount > 0")
        .groupBy(utc_day().alias("invoice_date"), "country")
        .agg(
            gross_amount.cast("double").alias("gross_amount"),
            cancelled_amount.cast("double").alias("cancelled_amount"),
            F.count_if("cancelled").alias("cancelled_rows"),
            (gross_amount - cancelled_amount).cast("double").alias("net_amount"),
        )
    )


def _lines_with_quantity_and_time(lines: DataFrame) -> DataFrame:
    typed = lines.transform(coerce_numeric, ["quantity"]).transform(coerce_timestamp)
    return drop_incomplete(typed, ["quantity", "invoice_ts"])
