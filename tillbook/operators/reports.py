"""Reports and chart data built on the marts.

Each function takes a mart from ``Mart.with_exact_amount``. Unpartitioned windows are used only
to number small results: a top-N list or one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import round_to_cents
from tillbook.operators.frames import union_batches


def daily_totals(daily_mart: DataFrame) -> DataFrame:
    """Return each day's total sales and number of countries with sales, in date order."""
    totals = daily_mart.groupBy("invoice_date").agg(
        F.count("*").alias("country_count"),
        round_to_cents(F.sum("exact_sales_amount")).alias("daily_total"),
    )
    return totals.orderBy("invoice_date")


def top_countries(daily_mart: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top countries by sales. An invoice is counted once for each day it spans."""
    totals = daily_mart.groupBy("country").agg(
        round_to_cents(F.sum("exact_sales_amount")).alias("country_total"),
        F.sum("transaction_count").alias("transactions"),
    )
    return _with_row_number(totals, [F.desc("country_total"), F.asc("country")], limit)


def weekday_report(mart: DataFrame) -> DataFrame:
    """Return sales rounded to cents and invoice counts from the weekday mart, Sunday first."""
    sales = round_to_cents(F.col("exact_sales_amount")).alias("sales")
    return mart.select("day_of_week", "day_num", sales, "transaction_count").orderBy(
        "day_num"
    )


def chart_series(
    mart: DataFrame,
    dimension: str,
    measure: str = "exact_sales_amount",
    order_by: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Build a chart series with ``position``, ``label`` and the summed measure as ``value``.

    Points are sorted by the mart column ``order_by`` if given, otherwise by descending value.
    """
    sort_key = F.min(order_by) if order_by else -F.sum(measure)
    points = mart.groupBy(dimension).agg(
        F.sum(measure).alias("value"), sort_key.alias("_key")
    )
    return _with_row_number(points, [F.asc("_key"), F.asc(dimension)], limit).select(
        "position",
        F.col(dimension).cast("string").alias("label"),
        F.col("value").cast("double"),
    )


def dashboard_datasets(
    daily_mart: DataFrame, weekday_mart: DataFrame, top_n: int = 10
) -> DataFrame:
    """Build the three sales chart series: by date, by weekday and for the ``top_n`` countries."""
    charts = {
        "by_date": chart_series(daily_mart, "invoice_date", order_by="invoice_date"),
        "by_weekday": chart_series(weekday_mart, "day_of_week", order_by="day_num"),
        "top_countries": chart_series(daily_mart, "country", limit=top_n),
    }
    series = [
        points.select(F.lit(name).alias("chart"), "*")
        for name, points in charts.items()
    ]
    return union_batches(*series).withColumnRenamed("value", "total_sales_amount")


def _with_row_number(
    df: DataFrame, order: Sequence[Column], limit: int | None
) -> DataFrame:
    if limit is not None:
        df = df.orderBy(*order).limit(limit)
    return df.withColumn(
        "position", F.row_number().over(Window.orderBy(*order)).cast("bigint")
    )
