"""Landing zone queries: read workbooks and daily files, split lines by day and publish files."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import landing as jobs
from tillbook.jobs import rebuild
from tillbook.operators import frames
from tillbook.operators.cleaning import coerce_timestamp
from tillbook.plans.settings import LOAD_DATE, REPORTING_PERIOD
from tillbook.plans.sql_terms import (
    FILE_CTES,
    IN_PERIOD,
    LANDED_CTES,
    RAW_FIELDS_SQL,
    TYPED_CTES,
    null_if_missing,
)
from tillbook.schema import RAW_FIELDS
from tillbook.sources import daily_csv, landing, workbooks
from tillbook.sources.tables import read_table, table_path
from tillbook.storage import create_scratch_folder


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of each workbook's first sheet, with their source file and row number."""
    return workbooks.read_workbooks(spark, table_path(data_dir, "workbooks")).lines


def split_workbooks_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the period's workbook lines as daily CSVs and master files, and return a summary."""
    source = table_path(data_dir, "workbooks")
    target = create_scratch_folder(spark, "landing")
    return jobs.split_workbooks(spark, source, target, REPORTING_PERIOD)


def workbooks_to_raw_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the workbooks, publish and profile the output, and return counts for the raw zone."""
    source = table_path(data_dir, "workbooks")
    output_dirs = create_scratch_folder(spark, "landing"), create_scratch_folder(
        spark, "published"
    )
    return rebuild.publish_workbooks_to_raw_zone(
        spark, source, *output_dirs, REPORTING_PERIOD
    )


def prepare_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the period's raw lines as daily CSVs and master files, and return a summary."""
    lines = read_table(spark, data_dir, "invoice_lines")
    return jobs.prepare_landing(
        lines, create_scratch_folder(spark, "landing"), REPORTING_PERIOD
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the daily split of the period's raw lines without writing the files."""
    return jobs.summarize_split(
        read_table(spark, data_dir, "invoice_lines"), REPORTING_PERIOD
    )


SPLIT_SUMMARY_SQL = PREPARE_LANDING_SQL = f"""
    WITH {TYPED_CTES}
    SELECT (SELECT count(instant) FROM typed) AS dated_rows, count(*) AS period_rows,
           min(invoice_date) AS first_date, max(invoice_date) AS last_date,
           count(DISTINCT invoice_date) AS day_count,
           count(DISTINCT (stock_code, description)) AS product_pairs,
           count(DISTINCT country) AS country_count
    FROM typed WHERE {IN_PERIOD}
"""


def write_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw lines with a valid timestamp as daily CSV files and read them back."""
    root = create_scratch_folder(spark, "landing")
    daily_csv.write_daily_csv(read_table(spark, data_dir, "invoice_lines"), root)
    return coerce_timestamp(daily_csv.read_daily_csv(spark, root))


_READ_BACK = ", ".join(
    f"{'instant' if field == 'invoice_ts' else null_if_missing(field)} AS {field}"
    for field in RAW_FIELDS
)
WRITE_DAILY_CSV_SQL = f"""
    WITH {TYPED_CTES}
    SELECT invoice_date AS landing_date, {_READ_BACK} FROM typed WHERE instant IS NOT NULL
"""


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all daily files, aligning differing headers by column name."""
    return landing.read_landing(spark, table_path(data_dir, "landing_files"))


READ_LANDING_FILES_SQL = f"WITH {LANDED_CTES} SELECT * FROM landed"


def read_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily files for ``LOAD_DATE``."""
    return landing.read_day(spark, table_path(data_dir, "landing_files"), LOAD_DATE)


READ_DAY_SQL = (
    f"WITH {LANDED_CTES} SELECT * FROM landed WHERE file_date = '{LOAD_DATE}'"
)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the already ingested raw lines with the lines in the landing files."""
    landed = read_landing_files(spark, data_dir).withColumnRenamed(
        "file_path", "source_file"
    )
    return frames.union_batches(read_table(spark, data_dir, "invoice_lines"), landed)


UNION_BATCHES_SQL = f"""
    WITH {LANDED_CTES}
    SELECT * FROM invoice_lines UNION ALL SELECT file_path, file_date, NULL, {RAW_FIELDS_SQL} FROM landed
"""


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each shop's daily and master files with sizes; missing master files have a null size."""
    return jobs.build_landing_manifest(spark, table_path(data_dir, "landing_files"))


LANDING_MANIFEST_SQL = f"""
    WITH {FILE_CTES}
    SELECT file_path, shop, kind, file_date, length(hex(file_bytes)) // 2 AS size_bytes FROM files
    UNION ALL
    SELECT shop || '/' || kind || '.csv', shop, kind, NULL, NULL
    FROM (SELECT shop, unnest(['products', 'countries']) AS kind FROM files
          EXCEPT SELECT shop, kind FROM files)
"""


def publish_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy daily and master files to a raw zone, and list the copies and missing master files."""
    source = table_path(data_dir, "landing_files")
    target = create_scratch_folder(spark, "published")
    return jobs.publish_landing_zone(spark, source, target)


PUBLISH_LANDING_ZONE_SQL = f"""
    SELECT 'raw/' || file_path AS target_path, shop, kind, file_date,
           if(size_bytes IS NULL, 'missing', 'copied') AS status, size_bytes
    FROM ({LANDING_MANIFEST_SQL})
"""
