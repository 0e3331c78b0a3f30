"""Raw lines as CSV, in one folder per day: ``transactions/landing_date=<day>/part-*.csv``.

A day is a folder and not a file, so that many tasks can write and read a large one.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_day
from tillbook.functions.values import null_if_missing
from tillbook.operators.cleaning import drop_undated
from tillbook.schema import HEADER_NAMES
from tillbook.sources.tables import escape_glob

logger = logging.getLogger(__name__)

DAY_FOLDER_PREFIX = "transactions/landing_date="

# Spark's defaults trim whitespace, treat backslashes and NULs as escape characters, and normalize
# line endings inside quotes.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "quoteAll": True,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Multiline CSV files are not splittable, so each must be small enough for a single task.
    "maxRecordsPerFile": 1_000_000,
}
CSV_READ_OPTIONS = {**CSV_DIALECT, "multiLine": True, "enforceSchema": False}


def write_daily_csv(
    lines_df: DataFrame, root: str, time_column: str = "invoice_ts"
) -> int:
    """Write dated raw lines, partitioned by UTC date, and return the number of days written.

    Only those partitions are overwritten. ``time_column`` may hold already parsed timestamps.
    """
    dated_df = drop_undated(
        lines_df.withColumn("_instant", F.col(time_column)), "_instant"
    )
    csv_columns = [F.col(field).alias(header) for field, header in HEADER_NAMES.items()]
    observation = Observation()
    (
        dated_df.select(*csv_columns, utc_day("_instant").alias("landing_date"))
        .hint("rebalance", "landing_date")
        .observe(observation, F.size(F.collect_set("landing_date")).alias("days"))
        .write.options(**CSV_WRITE_OPTIONS, partitionOverwriteMode="dynamic")
        .partitionBy("landing_date")
        .csv(f"{root}/transactions", mode="overwrite")
    )
    logger.info("wrote %d days to %s", observation.get["days"], root)
    return observation.get["days"]


def read_daily_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read ``landing_date`` and the eight raw fields. Filtering on the date prunes partitions."""
    schema = ", ".join(f"{header} string" for header in HEADER_NAMES.values())
    raw_df = spark.read.options(**CSV_READ_OPTIONS).csv(
        escape_glob(f"{root}/transactions"), schema=f"{schema}, landing_date date"
    )
    fields = [
        null_if_missing(header).alias(name) for name, header in HEADER_NAMES.items()
    ]
    return raw_df.select("landing_date", *fields)
