"""Pre-load data quality checks on delivered files, and post-load reconciliation."""

import operator
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import WEEKDAYS, utc_day, utc_hour
from tillbook.functions.values import read_instant, read_number
from tillbook.operators.cleaning import ESSENTIAL_FIELDS, coerce_timestamp, drop_undated
from tillbook.operators.frames import union_batches, with_columns_once
from tillbook.operators.profiling import anomalies, count_by_condition
from tillbook.operators.skew import join_lookup
from tillbook.operators.validation import loadable_rows
from tillbook.schema import HEADER_NAMES, NUMERIC_FIELDS, RAW_FIELDS

_FIELD_PARSERS = {
    "quantity": read_number,
    "unit_price": read_number,
    "invoice_ts": read_instant,
    "customer_id": read_number,
}


def unreadable_values(lines: DataFrame) -> DataFrame:
    """Report each raw value that parses to null, with row and file counts and file date range."""
    invalid = {
        field: F.when(_any_null_or_unparseable(field), F.col(field))
        for field in _FIELD_PARSERS
    }
    return (
        with_columns_once(lines, invalid)
        .unpivot(
            ["source_file", "file_date"], list(invalid), "column_name", "raw_value"
        )
        .where(F.isnotnull("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.min("file_date").alias("first_file_date"),
            F.max("file_date").alias("last_file_date"),
        )
    )


def daily_quality_drift(lines: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compare each file date's guest, anomaly and incomplete-row rates with the preceding days."""
    measures = {
        "guest": F.isnull("customer_id"),
        **anomalies(),
        "incomplete": _any_null_or_unparseable(*ESSENTIAL_FIELDS),
    }
    daily_counts = lines.groupBy("file_date").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in measures.items()),
    )
    date_window = Window.partitionBy("measure").orderBy(F.unix_date("file_date"))
    prior = date_window.rangeBetween(-lookback_days, -1)
    return (
        daily_counts.unpivot(
            ["file_date", "row_count"], list(measures), "measure", "hit_count"
        )
        .select(
            "file_date",
            "measure",
            "row_count",
            "hit_count",
            (F.col("hit_count") / F.col("row_count")).alias("rate"),
            (F.sum("hit_count").over(prior) / F.sum("row_count").over(prior)).alias(
                "prior_rate"
            ),
        )
        .withColumn("rate_ratio", F.try_divide("rate", "prior_rate"))
    )


def hourly_quality(lines: DataFrame) -> DataFrame:
    """Count guest lines, anomalies and invalid numbers per hour. Undated lines get a null hour."""
    checks = anomalies()
    measures = {
        "guest": F.isnull("customer_id"),
        **{
            name: checks[name]
            for name in ("cancelled", "negative_quantity", "nonpositive_price")
        },
        "bad_number": _any_null_or_unparseable(*NUMERIC_FIELDS),
    }
    grouped_by_hour = coerce_timestamp(lines).groupBy(utc_hour().alias("hour_start"))
    return grouped_by_hour.agg(
        F.count("*").alias("row_count"), *count_by_condition(measures)
    )


def late_line_report(lines: DataFrame) -> DataFrame:
    """Report lines whose invoice date differs from their file date, to find the days to refresh."""
    return (
        drop_undated(lines)
        .withColumn("invoice_date", utc_day())
        .where(F.col("invoice_date") != F.col("file_date"))
        .groupBy("invoice_date", "file_date")
        .agg(
            F.datediff("file_date", "invoice_date").cast("bigint").alias("delay_days"),
            F.count("*").alias("row_count"),
            F.count_distinct("invoice_no").alias("invoice_count"),
            F.count_distinct("source_file").alias("file_count"),
        )
    )


def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """Report duplicate raw lines with counts of their copies, source locations and files.

    ``copies > places`` means that a file was redelivered, and ``places > file_count`` means that
    a line was entered more than once in the same file.
    """
    # Most lines are unique. Counting hashes filters them out without shuffling the text columns.
    hashed = lines.withColumn("_hash", F.xxhash64(*RAW_FIELDS))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    return (
        join_lookup(hashed, duplicate_hashes, ["_hash"], "semi")
        .groupBy(*RAW_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("source_file", "line_no").alias("places"),
            F.count_distinct("source_file").alias("file_count"),
        )
        .where("copies > 1")
    )


def reconcile_landing_with_fact(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile the loadable raw lines with the fact rows by invoice.

    An invoice is equal if both sides have the same row count for each (code, quantity, price).
    """
    item_keys = ("invoice_no", "stock_code", "quantity", "unit_price")
    combined = union_batches(
        loadable_rows(lines).select(*item_keys, F.lit(True).alias("is_landed")),
        fact.select(*item_keys, F.lit(False).alias("is_landed")),
    )
    item_counts = combined.groupBy(*item_keys).agg(
        F.count_if("is_landed").alias("landed"),
        F.count_if(~F.col("is_landed")).alias("loaded"),
        # Doubles sum integers exactly below 9e15, and larger sums raise no overflow error.
        F.col("quantity").cast("double").alias("wide_quantity"),
    )
    status = (
        F.when(F.sum("loaded") == 0, "not_loaded")
        .when(F.sum("landed") == 0, "not_landed")
        .when(F.bool_and(F.col("landed") == F.col("loaded")), "equal")
        .otherwise("different")
    )
    return item_counts.groupBy("invoice_no").agg(
        F.sum("landed").alias("landed_lines"),
        F.sum("loaded").alias("loaded_lines"),
        F.expr("try_cast(sum(landed * wide_quantity) AS BIGINT) AS landed_quantity"),
        F.expr("try_cast(sum(loaded * wide_quantity) AS BIGINT) AS loaded_quantity"),
        status.alias("status"),
    )


def header_drift(headers: DataFrame) -> DataFrame:
    """Report files whose ``header`` has missing, extra or reordered columns."""
    header = F.col("header")
    expected = F.lit(list(HEADER_NAMES.values()))

    def is_extra(name: Column, index: Column) -> Column:
        return ~F.array_contains(expected, name) | (
            F.array_position(header, name) <= index
        )

    is_reordered = F.array_intersect(header, expected) != F.array_intersect(
        expected, header
    )
    return headers.where(header != expected).select(
        "file_path",
        F.array_join(F.array_except(expected, header), ",").alias("missing_columns"),
        F.array_join(F.filter(header, is_extra), ",").alias("extra_columns"),
        is_reordered.alias("reordered"),
    )


def trading_days(
    start: date, end: date, closed_days: Sequence[str] = ("Saturday",)
) -> list[date]:
    """Return the dates from ``start`` to ``end`` inclusive, excluding closed weekdays."""
    days = (start + timedelta(offset) for offset in range((end - start).days + 1))
    return [day for day in days if WEEKDAYS[day.weekday()] not in closed_days]


def calendar_gaps(deliveries: DataFrame, expected: Sequence[date]) -> DataFrame:
    """Find ranges of consecutive expected dates with no matching ``file_date``, per ``shop``."""
    calendar = F.lit([day.isoformat() for day in sorted(expected)]).cast("array<date>")
    position = F.array_position(calendar, F.col("file_date")).cast("int")
    # The calendar length bounds each set. Sentinels at both ends catch leading and trailing gaps.
    delivered_positions = F.array_union(
        F.collect_set(position), F.lit([0, len(expected) + 1])
    )
    shops = deliveries.groupBy("shop").agg(
        F.sort_array(delivered_positions).alias("before")
    )
    shops = shops.withColumn("after", F.slice("before", 2, len(expected) + 1))
    missing_days = F.col("after") - F.col("before") - 1
    return (
        shops.select("shop", F.inline(F.arrays_zip("before", "after")))
        .where(missing_days > 0)
        .select(
            "shop",
            F.element_at(calendar, F.col("before") + 1).alias("gap_start"),
            F.element_at(calendar, F.col("after") - 1).alias("gap_end"),
            missing_days.cast("bigint").alias("missing_days"),
        )
    )


def delivery_punctuality(deliveries: DataFrame, days_allowed: int = 1) -> DataFrame:
    """Summarize delivery delays per ``shop``, in days from ``file_date`` to ``modified_at``.

    A file is late if its delay exceeds ``days_allowed``. The longest delay indicates how long a
    day's totals may still change.
    """
    delay = F.datediff(utc_day("modified_at"), "file_date").cast("bigint")
    return deliveries.groupBy("shop").agg(
        F.count("*").alias("file_count"),
        F.count_if(delay > days_allowed).alias("late_files"),
        F.avg(delay).alias("mean_delay_days"),
        F.max(delay).alias("longest_delay_days"),
        F.max("file_date").alias("last_file_date"),
    )


def _any_null_or_unparseable(*fields: str) -> Column:
    """Return a condition that is true if any of the given raw fields is null or unparseable."""
    null_checks = [_FIELD_PARSERS[field](field).isNull() for field in fields]
    return reduce(operator.or_, null_checks)
