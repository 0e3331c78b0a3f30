"""Data profiling of the raw lines: exact statistics, and approximations for very large datasets."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import profiling as jobs
from tillbook.operators import profiling, sketches
from tillbook.operators.marts import weekday_pattern
from tillbook.plans.sql_terms import (
    LANDED_CTES,
    SALES_CTE,
    TYPED_CTES,
    timestamp_sql,
    number_sql,
    union_per_column,
)
from tillbook.schema import NUMERIC_FIELDS, RAW_FIELDS, TEXT_FIELDS
from tillbook.sources.tables import read_table, table_path
from tillbook.storage import create_scratch_folder

_WEEK = """
    week AS (SELECT dayname(day) AS day_of_week, isodow(day) AS position
             FROM range(DATE '2024-01-01', DATE '2024-01-08', INTERVAL 1 DAY) days(day))"""
_OTHER_VALUES = " + ".join(
    f"count({field})" for field in RAW_FIELDS if field != "customer_id"
)
_ANOMALIES = """
    count(*) FILTER (units < 0) AS negative_quantity_rows,
    count(*) FILTER (price <= 0) AS nonpositive_price_rows,
    count(*) FILTER (cancelled) AS cancelled_rows"""
_SUMMARY = f"""
    count(*) AS row_count, 8::BIGINT AS column_count, min(instant) AS first_ts,
    max(instant) AS last_ts, count(DISTINCT invoice_date) AS day_count,
    count(DISTINCT invoice_date) FILTER (isodow(invoice_date) > 5) AS weekend_days,
    count(*) - count(instant) AS undated_rows,
    1 - count(customer_id) / nullif(count(*), 0) AS customer_missing_rate,
    1 - ({_OTHER_VALUES}) / nullif(7 * count(*), 0) AS other_missing_rate, {_ANOMALIES}"""


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def profile_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profile of all daily files and return its one-row summary."""
    landing_path = table_path(data_dir, "landing_files")
    output_path = create_scratch_folder(spark, "profile")
    return jobs.profile_landing_zone(spark, landing_path, output_path)["summary"]


PROFILE_LANDING_ZONE_SQL = f"""
    WITH {LANDED_CTES} SELECT (SELECT count(*) FROM daily_files) AS file_count, {_SUMMARY} FROM typed
"""


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, date range, null rates and anomaly counts of the raw lines."""
    return profiling.profile_summary(_read_lines(spark, data_dir))


PROFILE_SUMMARY_SQL = f"WITH {TYPED_CTES} SELECT {_SUMMARY} FROM typed"


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file, row and column counts and the timestamp range of the raw lines."""
    return profiling.dataset_overview(_read_lines(spark, data_dir))


DATASET_OVERVIEW_SQL = f"""
    WITH {TYPED_CTES}
    SELECT count(DISTINCT source_file) AS file_count, count(*) AS row_count,
           8::BIGINT AS column_count, min(instant) AS first_ts, max(instant) AS last_ts
    FROM typed
"""


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw column's data type from its values, overall and per file."""
    return profiling.column_types(_read_lines(spark, data_dir))


_CELLS = union_per_column(
    "SELECT source_file, 'COLUMN' AS column_name, COLUMN AS text FROM invoice_lines",
    RAW_FIELDS,
)
COLUMN_TYPES_SQL = rf"""
    WITH types AS (
        SELECT column_name, source_file, CASE count(text)
            WHEN count(try_cast(trim(text) AS BIGINT))
                 FILTER (regexp_full_match(text, ' *[+-]?\d+ *')) THEN 'bigint'
            WHEN count({number_sql("text")}) THEN 'double'
            WHEN count({timestamp_sql("text")}) THEN 'timestamp' ELSE 'string' END AS kind
        FROM ({_CELLS}) GROUP BY column_name, ROLLUP (source_file)
    )
    SELECT column_name, coalesce(min(kind) FILTER (source_file IS NULL), 'bigint') AS inferred_type,
           count(source_file) FILTER (kind = 'bigint') AS bigint_files,
           count(source_file) FILTER (kind = 'double') AS double_files,
           count(source_file) FILTER (kind = 'timestamp') AS timestamp_files,
           count(source_file) FILTER (kind = 'string') AS string_files
    FROM unnest({list(RAW_FIELDS)}) names(column_name) LEFT JOIN types USING (column_name)
    GROUP BY column_name
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of raw quantities and prices."""
    return profiling.describe_numeric(_read_lines(spark, data_dir))


DESCRIBE_NUMERIC_SQL = union_per_column(
    f"""
    SELECT 'COLUMN' AS column_name, count(x) AS value_count, avg(x) AS mean_value,
           stddev_samp(x) AS std_dev, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
           quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {number_sql("COLUMN")} AS x FROM invoice_lines)
    """,
    NUMERIC_FIELDS,
)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and most frequent value of each raw text column."""
    return profiling.describe_categorical(_read_lines(spark, data_dir))


DESCRIBE_CATEGORICAL_SQL = union_per_column(
    """
    SELECT 'COLUMN' AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count,
           count(*) AS distinct_count, first(COLUMN ORDER BY n DESC, COLUMN) AS top_value,
           max(n) AS top_count
    FROM (SELECT COLUMN, count(*) AS n FROM invoice_lines WHERE COLUMN IS NOT NULL GROUP BY 1)
    """,
    TEXT_FIELDS,
)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's null count and rate, in descending order."""
    return profiling.missing_profile(_read_lines(spark, data_dir))


_NULLS = union_per_column(
    "SELECT 'COLUMN', count(*) - count(COLUMN), nullif(count(*), 0) FROM invoice_lines",
    RAW_FIELDS,
)
MISSING_PROFILE_SQL = f"""
    SELECT column_name, missing_count, missing_count / total AS missing_rate,
           printf('%.1f%%', round_even(1000 * missing_count / total, 0) / 10) AS missing_label,
           row_number() OVER (ORDER BY missing_count DESC, column_name) AS position
    FROM ({_NULLS}) counts(column_name, missing_count, total)
"""


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative quantities, non-positive prices and cancellations in the raw lines."""
    return profiling.anomaly_counts(_read_lines(spark, data_dir))


ANOMALY_COUNTS_SQL = f"""
    WITH {TYPED_CTES}
    SELECT {_ANOMALIES}, count(*) FILTER (cancelled AND units < 0) AS cancelled_negative_rows
    FROM typed
"""


def cancellation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of cancellation lines with a negative quantity."""
    return profiling.cancellation_overlap(_read_lines(spark, data_dir))


CANCELLATION_OVERLAP_SQL = f"""
    WITH {TYPED_CTES}
    SELECT count(*) FILTER (units < 0) AS cancelled_negative_rows, count(*) AS cancelled_rows,
           cancelled_negative_rows / nullif(cancelled_rows, 0) AS negative_share
    FROM typed WHERE cancelled
"""


def daily_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines per day."""
    return profiling.daily_row_counts(_read_lines(spark, data_dir))


DAILY_ROW_COUNTS_SQL = f"""
    WITH {TYPED_CTES}
    SELECT invoice_date, count(*) AS row_count FROM typed WHERE instant IS NOT NULL GROUP BY 1
"""


def monthly_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines per month."""
    return profiling.monthly_row_counts(_read_lines(spark, data_dir))


MONTHLY_ROW_COUNTS_SQL = f"""
    WITH {TYPED_CTES}
    SELECT date_trunc('month', invoice_date)::DATE AS month_start, count(*) AS row_count
    FROM typed WHERE instant IS NOT NULL GROUP BY 1
"""


def weekday_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines for all seven days of the week, starting with Monday."""
    return profiling.weekday_row_counts(_read_lines(spark, data_dir))


WEEKDAY_ROW_COUNTS_SQL = f"""
    WITH {TYPED_CTES}, {_WEEK}
    SELECT day_of_week, position, nullif(count(instant), 0) AS row_count
    FROM week LEFT JOIN typed ON isodow(invoice_date) = position GROUP BY 1, 2
"""


def complete_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday mart for Monday through Sunday, zero-filling days without sales."""
    weekdays_df = weekday_pattern(read_table(spark, data_dir, "fact_lines")).drop(
        "day_num"
    )
    return profiling.complete_weekdays(weekdays_df, fill=0)


COMPLETE_WEEKDAYS_SQL = f"""
    WITH {SALES_CTE}, {_WEEK}
    SELECT day_of_week, position, coalesce(sum(sales_amount), 0) AS total_sales_amount,
           count(DISTINCT invoice_no) AS transaction_count
    FROM week LEFT JOIN sales ON isodow(invoice_date) = position GROUP BY 1, 2
"""


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate raw quantity and price quartiles and tail quantiles, by landing date and overall."""
    return sketches.approx_describe_numeric(_read_lines(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each raw column."""
    return sketches.approx_column_cardinality(_read_lines(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices, products, customers and countries that occur in at least 0.5% of raw lines."""
    return sketches.approx_frequent_values(_read_lines(spark, data_dir))
