"""Queries that clean and validate raw lines, both end to end and as individual steps."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cleaning, validation
from tillbook.operators.skew import join_lookup
from tillbook.plans.settings import REPORTING_PERIOD
from tillbook.plans.sql_terms import (
    FACT_COLUMNS_SQL,
    IN_PERIOD,
    RAW_FIELDS_SQL,
    SALES_CTE,
    TYPED_CTES,
)
from tillbook.sources.tables import read_table


def _read_lines(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read raw lines, optionally selecting only ``fields`` plus the source file and line number."""
    lines = read_table(spark, data_dir, "invoice_lines")
    return lines.select("source_file", "line_no", *fields) if fields else lines


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw lines, add sales amounts, and drop cancellations and incomplete lines."""
    return cleaning.clean_transactions(_read_lines(spark, data_dir).drop("file_date"))


CLEAN_TRANSACTIONS_SQL = f"""
    WITH {TYPED_CTES}
    SELECT source_file, line_no, invoice_no, stock_code, description, units AS quantity,
           instant AS invoice_ts, price AS unit_price, customer AS customer_id, country,
           units * price AS sales_amount
    FROM typed WHERE kept
"""


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines with a timestamp within the reporting period."""
    return cleaning.filter_period(
        _read_lines(spark, data_dir).drop("file_date"), REPORTING_PERIOD
    )


FILTER_PERIOD_SQL = f"""
    WITH {TYPED_CTES}
    SELECT source_file, line_no, {RAW_FIELDS_SQL.replace("invoice_ts", "instant AS invoice_ts")}
    FROM typed WHERE {IN_PERIOD}
"""


def drop_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw lines with a missing or unparseable timestamp."""
    return cleaning.drop_undated(_read_lines(spark, data_dir))


DROP_UNDATED_SQL = f"""
    WITH {TYPED_CTES}
    SELECT source_file, file_date, line_no, {RAW_FIELDS_SQL.replace("invoice_ts", "instant AS invoice_ts")}
    FROM typed WHERE instant IS NOT NULL
"""


def select_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation lines that cleaning filters out."""
    return cleaning.select_cancellations(_read_lines(spark, data_dir))


SELECT_CANCELLATIONS_SQL = "SELECT * FROM invoice_lines WHERE invoice_no LIKE 'C%'"


def exclude_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw lines except cancellations."""
    return cleaning.exclude_cancellations(_read_lines(spark, data_dir))


EXCLUDE_CANCELLATIONS_SQL = """
    SELECT * FROM invoice_lines WHERE invoice_no IS NULL OR invoice_no NOT LIKE 'C%'
"""


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line's timestamp; unparseable values become null."""
    return cleaning.coerce_timestamp(_read_lines(spark, data_dir, "invoice_ts"))


COERCE_TIMESTAMP_SQL = (
    f"WITH {TYPED_CTES} SELECT source_file, line_no, instant AS invoice_ts FROM typed"
)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw line's quantity and price to numbers; unparseable values become null."""
    return cleaning.coerce_numeric(
        _read_lines(spark, data_dir, "quantity", "unit_price")
    )


COERCE_NUMERIC_SQL = f"""
    WITH {TYPED_CTES} SELECT source_file, line_no, units AS quantity, price AS unit_price FROM typed
"""


def stringify_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's key columns as strings."""
    keys = _read_lines(spark, data_dir, "invoice_no", "stock_code")
    return cleaning.stringify_keys(keys, keys.columns)


STRINGIFY_KEYS_SQL = """
    SELECT source_file, line_no::VARCHAR AS line_no, invoice_no, stock_code FROM invoice_lines
"""


def normalize_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize customer IDs to digit strings, with null for guests and unparseable IDs."""
    return cleaning.normalize_customer_id(
        _read_lines(spark, data_dir, "customer_id"), on_error="null"
    )


NORMALIZE_CUSTOMER_ID_SQL = f"""
    WITH {TYPED_CTES} SELECT source_file, line_no, customer AS customer_id FROM typed
"""


def with_sales_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's quantity, unit price and signed sales amount."""
    return cleaning.with_sales_amount(coerce_numeric(spark, data_dir))


WITH_SALES_AMOUNT_SQL = f"""
    SELECT *, quantity * unit_price AS sales_amount FROM ({COERCE_NUMERIC_SQL})
"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity, price and timestamp of raw lines that have all three."""
    lines = _read_lines(spark, data_dir, *cleaning.ESSENTIAL_FIELDS)
    return cleaning.drop_incomplete(
        cleaning.coerce_timestamp(cleaning.coerce_numeric(lines))
    )


DROP_INCOMPLETE_SQL = f"""
    WITH {TYPED_CTES}
    SELECT source_file, line_no, units AS quantity, price AS unit_price, instant AS invoice_ts
    FROM typed WHERE complete
"""


def positive_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that count as sales."""
    return cleaning.positive_sales(read_table(spark, data_dir, "fact_lines"))


POSITIVE_SALES_SQL = (
    f"WITH {SALES_CTE} SELECT {FACT_COLUMNS_SQL}, invoice_date FROM sales"
)


def fact_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact schema violations in each file's cleaned lines and flag accepted files."""
    return validation.fact_schema_violations(_read_lines(spark, data_dir))


FACT_SCHEMA_VIOLATIONS_SQL = f"""
    WITH {TYPED_CTES}
    SELECT source_file, count(*) FILTER (kept) AS cleaned_rows,
           count(*) FILTER (kept AND invoice_no IS NULL) AS null_invoice_no,
           count(*) FILTER (kept AND stock_code IS NULL) AS null_stock_code,
           count(*) FILTER (kept AND country IS NULL) AS null_country,
           count(*) FILTER (kept AND (units <> trunc(units) OR abs(units) >= 2 ** 63))
               AS non_integer_quantity,
           count(customer_id) FILTER (kept AND customer IS NULL) AS unreadable_customer_id,
           NOT bool_or(faulty) AS accepted
    FROM typed GROUP BY source_file
"""


def enforce_fact_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the lines of accepted files, validate them and cast them to the fact schema."""
    rejected = (
        fact_schema_violations(spark, data_dir)
        .where("NOT accepted")
        .select("source_file")
    )
    accepted = join_lookup(
        _read_lines(spark, data_dir), rejected, ["source_file"], "anti"
    )
    return validation.enforce_fact_schema(cleaning.clean_transactions(accepted))


ENFORCE_FACT_SCHEMA_SQL = f"""
    WITH {TYPED_CTES}
    SELECT {FACT_COLUMNS_SQL}, invoice_date FROM loadable
    WHERE source_file NOT IN (SELECT source_file FROM typed WHERE faulty)
"""


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each landing date's raw line count into cancelled, incomplete and kept."""
    return validation.load_audit(_read_lines(spark, data_dir))


LOAD_AUDIT_SQL = f"""
    WITH {TYPED_CTES}
    SELECT file_date, count(DISTINCT source_file) AS file_count, count(*) AS rows_before,
           count(*) FILTER (cancelled) AS cancelled_rows,
           count(*) FILTER (NOT cancelled AND NOT complete) AS incomplete_rows,
           count(*) FILTER (kept) AS rows_kept
    FROM typed GROUP BY file_date
"""
