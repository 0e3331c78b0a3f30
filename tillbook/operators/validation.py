"""Validate lines and files before loading them into the fact table.

Parquet enforces neither NOT NULL nor integer quantities, so every load goes through these checks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_day
from tillbook.functions.values import is_cancellation, is_integer
from tillbook.operators.cleaning import (
    coerce_numeric,
    coerce_timestamp,
    is_complete,
    type_values,
)
from tillbook.schema import FACT_TYPES, REQUIRED_COLUMNS

# Fact schema violations that can remain after cleaning.
VIOLATIONS = (
    "null_invoice_no",
    "null_stock_code",
    "null_country",
    "non_integer_quantity",
    "unreadable_customer_id",
)


class FactSchemaError(ValueError):
    """Raised when rows violate the fact schema. ``violations`` holds the counts by type."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(violations)
        super().__init__(f"rows do not fit the fact table: {self.violations}")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Cast all raw lines and annotate each with its validation result.

    Adds ``kept`` (the line passes cleaning), one flag for each of ``VIOLATIONS`` (set on kept
    lines only) and ``reason``: the first failed check, or null if the line is loadable.
    """
    typed = type_values(
        lines.withColumn("_has_customer", F.col("customer_id").isNotNull())
    )
    conditions = {
        "null_invoice_no": F.isnull("invoice_no"),
        "null_stock_code": F.isnull("stock_code"),
        "null_country": F.isnull("country"),
        "non_integer_quantity": ~is_integer("quantity"),
        "unreadable_customer_id": F.col("_has_customer") & F.isnull("customer_id"),
    }
    reason = (
        F.when(is_cancellation(), "cancelled")
        .when(F.isnull("quantity"), "bad_quantity")
        .when(F.isnull("unit_price"), "bad_price")
        .when(F.isnull("invoice_ts"), "bad_timestamp")
        .when(~is_complete(["invoice_no", "stock_code", "country"]), "missing_required")
        .when(conditions["non_integer_quantity"], "non_integer_quantity")
        .when(conditions["unreadable_customer_id"], "bad_customer")
    )
    passes_cleaning = ~is_cancellation() & is_complete()
    flags = {name: passes_cleaning & conditions[name] for name in VIOLATIONS}
    return typed.withColumns({"kept": passes_cleaning, **flags, "reason": reason}).drop(
        "_has_customer"
    )


def as_fact_rows(typed: DataFrame, *keep: str) -> DataFrame:
    """Cast valid typed lines to the fact schema, followed by the ``keep`` passthrough columns."""
    columns = [
        F.col(name).cast(data_type).alias(name)
        for name, data_type in FACT_TYPES.items()
    ]
    return typed.select(*columns, utc_day().alias("invoice_date"), *keep)


def loadable_rows(lines: DataFrame, *keep: str) -> DataFrame:
    """Return the raw lines that pass validation, as fact rows."""
    return as_fact_rows(validate_lines(lines).where(F.isnull("reason")), *keep)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that fail validation, unchanged, each with its rejection ``reason``."""
    validated = validate_lines(lines.withColumn("_raw", F.struct(*lines.columns)))
    return validated.where(F.isnotnull("reason")).select("_raw.*", "reason")


def summarize_file_validation(
    validated: DataFrame, file_column: str, *extra_aggs: Column
) -> DataFrame:
    """Aggregate validation results per file. A single violation rejects the whole file."""
    counts = validated.groupBy(file_column).agg(
        F.count_if("kept").alias("cleaned_rows"),
        *(F.count_if(name).alias(name) for name in VIOLATIONS),
        *extra_aggs,
    )
    return counts.withColumn("accepted", F.greatest(*VIOLATIONS) == 0)


def fact_schema_violations(
    lines: DataFrame, file_column: str = "source_file"
) -> DataFrame:
    """Count fact schema violations in each file's cleaned lines and flag accepted files."""
    return summarize_file_validation(validate_lines(lines), file_column)


def enforce_fact_schema(cleaned: DataFrame) -> DataFrame:
    """Convert cleaned lines to fact rows. Raises ``FactSchemaError`` on any schema violation."""
    conditions = {f"null_{column}": F.isnull(column) for column in REQUIRED_COLUMNS}
    conditions["non_integer_quantity"] = ~is_integer("quantity")
    counts = cleaned.agg(
        *(F.count_if(cond).alias(name) for name, cond in conditions.items())
    )
    violations = {
        name: count for name, count in counts.first().asDict().items() if count
    }
    if violations:
        raise FactSchemaError(violations)
    return as_fact_rows(cleaned)


def load_audit(lines: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Break down each landing date's raw line count into cancelled, incomplete and kept."""
    cancelled = is_cancellation()
    file_counts = (
        lines.transform(coerce_numeric)
        .transform(coerce_timestamp)
        .groupBy("file_date", file_column)
        .agg(
            F.count("*").alias("rows_before"),
            F.count_if(cancelled).alias("cancelled_rows"),
            F.count_if(~cancelled & ~is_complete()).alias("incomplete_rows"),
            F.count_if(~cancelled & is_complete()).alias("rows_kept"),
        )
    )
    return file_counts.groupBy("file_date").agg(
        F.count(file_column).alias("file_count"),
        *(F.sum(name).alias(name) for name in file_counts.columns[2:]),
    )
