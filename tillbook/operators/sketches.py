"""Approximate aggregations using bounded-size sketches, for data too large to shuffle in full.

Each task builds its own sketches. A large scan produces too many for a single task to merge, so
they are merged in two stages: within a fixed number of buckets, and then across buckets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start, week_start
from tillbook.functions.sql_text import quote_identifier
from tillbook.operators.cleaning import coerce_numeric, positive_sales
from tillbook.operators.frames import labels, explode_by_label, union_batches
from tillbook.schema import NUMERIC_FIELDS, RAW_FIELDS, TEXT_FIELDS

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

_SKETCH_BUCKETS = 256
# About 50 KB, with a rank error below 0.15% at 99% confidence.
_QUANTILE_SKETCH = "kll_sketch_agg_double({0}, 2048)"
# At most 16 KB, with a standard error of 0.8%. Values are hashed because HLL skips empty strings.
_DISTINCT_SKETCH = "hll_sketch_agg(if({0} IS NULL, NULL, xxhash64({0})), 14)"


def approx_describe_numeric(
    lines: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Estimate quartiles and tail percentiles per ``file_date`` and overall (null ``file_date``).

    Each estimate is an actual input value. Counts, minimums and maximums are exact.
    """
    agg_sql = (
        f"{_QUANTILE_SKETCH} AS sketch, min({{0}}) AS least, max({{0}}) AS greatest"
    )
    merged_sketch = F.kll_merge_agg_double("sketch")
    estimates = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit(list(QUANTILES.values()))
    )
    return (
        _aggregate_per_bucket(
            coerce_numeric(lines, columns), columns, agg_sql, "file_date"
        )
        .groupingSets(
            [["column_name", "file_date"], ["column_name"]], "column_name", "file_date"
        )
        .agg(
            F.sum("value_count").alias("value_count"),
            F.min("least").alias("min_value"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("greatest").alias("max_value"),
        )
    )


def approx_column_cardinality(
    lines: DataFrame, columns: Sequence[str] = RAW_FIELDS
) -> DataFrame:
    """Return the exact non-null count and approximate distinct count for each column."""
    bucket_sketches = _aggregate_per_bucket(
        lines, columns, f"{_DISTINCT_SKETCH} AS sketch"
    )
    return (
        union_batches(
            bucket_sketches, labels(lines.sparkSession, "column_name", columns)
        )
        .groupBy("column_name")
        .agg(
            F.zeroifnull(F.sum("value_count")).alias("value_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def approx_frequent_values(
    lines: DataFrame, columns: Sequence[str] = TEXT_FIELDS, min_share: float = 0.005
) -> DataFrame:
    """Estimate which values make up at least ``min_share`` of a column's non-null values.

    Each sketch has ``40 / min_share`` counters. It never underestimates a count, and overestimates
    by less than ``min_share / 10`` of the total value count.
    """
    capacity = math.ceil(40 / min_share)
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {capacity})"
    )
    return (
        _aggregate_per_bucket(
            lines, columns, f"approx_top_k_accumulate({{0}}, {capacity}) AS sketch"
        )
        .groupBy("column_name")
        .agg(F.expr(top_k_sql).alias("top"), F.sum("value_count").alias("value_count"))
        .selectExpr(
            "column_name",
            "inline(top) AS (frequent_value, approx_count)",
            "value_count",
        )
        .where(
            f"frequent_value IS NOT NULL AND approx_count >= {min_share} * value_count"
        )
    )


def daily_sketches(fact: DataFrame) -> DataFrame:
    """Count sales rows and build HLL sketches of customers and invoices per day and country."""
    return (
        positive_sales(fact)
        .groupBy("invoice_date", "country")
        .agg(
            F.count("*").alias("sale_rows"),
            F.expr(_DISTINCT_SKETCH.format("customer_id")).alias("customers"),
            F.expr(_DISTINCT_SKETCH.format("invoice_no")).alias("invoices"),
        )
    )


def unique_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate each country's distinct customers and invoices by day, week, month and all time.

    Distinct counts are not additive across days, so the daily sketches are merged instead.
    """
    starts = {
        "day": F.col("invoice_date"),
        "week": week_start("invoice_date"),
        "month": month_start("invoice_date"),
        "all": F.lit(None).cast("date"),
    }
    periods = explode_by_label(
        "grain", {grain: {"period_start": s} for grain, s in starts.items()}
    )
    return (
        sketches.select("*", periods)
        .groupBy("grain", "period_start", "country")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("invoices")).alias("approx_invoices"),
        )
    )


def _aggregate_per_bucket(
    df: DataFrame, columns: Sequence[str], agg_sql: str, *group_by: str
) -> DataFrame:
    """Compute ``value_count`` and ``agg_sql`` per bucket, ``group_by`` key and ``column_name``.

    ``agg_sql`` is a comma-separated list of SQL aggregates with ``{0}`` as the column placeholder.
    Groups with only null values are dropped.
    """
    template = f"struct(count({{0}}) AS value_count, {agg_sql}) AS {{0}}"
    return (
        df.groupBy(F.pmod(F.spark_partition_id(), _SKETCH_BUCKETS), *group_by)
        .agg(*(F.expr(template.format(quote_identifier(column))) for column in columns))
        .unpivot(list(group_by), list(columns), "column_name", "summary")
        .select("column_name", *group_by, "summary.*")
        .where("value_count > 0")
    )
