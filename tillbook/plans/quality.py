"""Data quality checks on delivered files, and reconciliation of the fact table against them."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import quality
from tillbook.plans.settings import FIRST_LANDING_DATE, LAST_LANDING_DATE
from tillbook.plans.sql_terms import FILE_CTES, LANDED_CTES, RAW_FIELDS_SQL, TYPED_CTES
from tillbook.schema import HEADER_NAMES
from tillbook.sources.files import Files
from tillbook.sources.landing import ShopFolders, with_shop
from tillbook.sources.tables import read_table, table_path


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def _shop_folders(spark: SparkSession, data_dir: str) -> ShopFolders:
    return ShopFolders.of(Files.at(spark, table_path(data_dir, "landing_files")))


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable raw values that would cast to null, with counts and file date ranges."""
    return quality.unreadable_values(_read_lines(spark, data_dir))


UNREADABLE_VALUES_SQL = f"""
    WITH {TYPED_CTES}, faults(column_name, raw_value) AS (
        SELECT 'quantity', quantity, source_file, file_date FROM typed WHERE units IS NULL
        UNION ALL
        SELECT 'unit_price', unit_price, source_file, file_date FROM typed WHERE price IS NULL
        UNION ALL
        SELECT 'invoice_ts', invoice_ts, source_file, file_date FROM typed WHERE instant IS NULL
        UNION ALL
        SELECT 'customer_id', customer_id, source_file, file_date FROM typed WHERE customer IS NULL
    )
    SELECT column_name, raw_value, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
           min(file_date) AS first_file_date, max(file_date) AS last_file_date
    FROM faults WHERE raw_value IS NOT NULL GROUP BY 1, 2
"""


def daily_quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each landing date's guest, cancellation and anomaly rates with the prior 7 days."""
    return quality.daily_quality_drift(_read_lines(spark, data_dir))


DAILY_QUALITY_DRIFT_SQL = f"""
    WITH {TYPED_CTES}, wide AS (
        SELECT file_date, count(*) AS row_count, count(*) - count(customer_id) AS guest,
               count(*) FILTER (cancelled) AS cancelled,
               count(*) FILTER (units < 0) AS negative_quantity,
               count(*) FILTER (price <= 0) AS nonpositive_price,
               count(*) FILTER (NOT complete) AS incomplete
        FROM typed GROUP BY file_date
    ), hits AS (
        UNPIVOT wide ON COLUMNS(* EXCLUDE (file_date, row_count)) INTO NAME measure VALUE hit_count
    )
    SELECT *, rate / nullif(prior_rate, 0) AS rate_ratio
    FROM (
        SELECT file_date, measure, row_count, hit_count, hit_count / row_count AS rate,
               (SELECT sum(p.hit_count) / sum(p.row_count) FROM hits p
                WHERE p.measure = h.measure AND h.file_date - p.file_date BETWEEN 1 AND 7)
                   AS prior_rate
        FROM hits h
    )
"""


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw lines whose invoice date differs from their file date."""
    return quality.late_line_report(_read_lines(spark, data_dir))


LATE_LINE_REPORT_SQL = f"""
    WITH {TYPED_CTES}
    SELECT invoice_date, file_date, file_date - invoice_date AS delay_days, count(*) AS row_count,
           count(DISTINCT invoice_no) AS invoice_count, count(DISTINCT source_file) AS file_count
    FROM typed WHERE invoice_date <> file_date GROUP BY 1, 2
"""


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate raw lines, with counts that distinguish duplicate entry from redelivery."""
    return quality.duplicate_line_report(_read_lines(spark, data_dir))


DUPLICATE_LINE_REPORT_SQL = f"""
    SELECT {RAW_FIELDS_SQL}, count(*) AS copies, count(DISTINCT (source_file, line_no)) AS places,
           count(DISTINCT source_file) AS file_count
    FROM invoice_lines GROUP BY {RAW_FIELDS_SQL} HAVING copies > 1
"""


def reconcile_landing_with_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each invoice's landed lines with its rows in the fact table."""
    fact_df = read_table(spark, data_dir, "fact_lines")
    return quality.reconcile_landing_with_fact(_read_lines(spark, data_dir), fact_df)


_CONTENTS = """
    invoice_no, count(*) AS lines, sum(quantity)::BIGINT AS units,
    list_sort(list((stock_code, quantity, unit_price))) AS items"""
RECONCILE_LANDING_WITH_FACT_SQL = f"""
    WITH {TYPED_CTES}
    SELECT invoice_no, coalesce(a.lines, 0) AS landed_lines, coalesce(b.lines, 0) AS loaded_lines,
           coalesce(a.units, 0) AS landed_quantity, coalesce(b.units, 0) AS loaded_quantity,
           CASE WHEN b.lines IS NULL THEN 'not_loaded' WHEN a.lines IS NULL THEN 'not_landed'
                WHEN a.items = b.items THEN 'equal' ELSE 'different' END AS status
    FROM (SELECT {_CONTENTS} FROM loadable GROUP BY 1) a
    FULL JOIN (SELECT {_CONTENTS} FROM fact_lines GROUP BY 1) b USING (invoice_no)
"""


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily files whose header does not match the expected eight columns."""
    return quality.header_drift(_shop_folders(spark, data_dir).headers())


HEADER_DRIFT_SQL = f"""
    WITH {LANDED_CTES}, headers AS (
        SELECT file_path, coalesce(texts, []) AS names, {list(HEADER_NAMES.values())} AS expected,
               [name FOR name IN expected IF NOT list_contains(names, name)] AS absent,
               [list_position(names, name) FOR name IN expected IF list_contains(names, name)]
                   AS places,
               [name FOR name, place IN names IF NOT list_contains(places, place)] AS extra
        FROM daily_files LEFT JOIN (FROM records WHERE record_no = 1) USING (file_path)
    )
    SELECT file_path, coalesce(array_to_string(absent, ','), '') AS missing_columns,
           coalesce(array_to_string(extra, ','), '') AS extra_columns,
           places <> list_sort(places) AS reordered
    FROM headers WHERE names <> expected
"""


def landing_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's ranges of consecutive trading days with no daily file."""
    daily_files_df = _shop_folders(spark, data_dir).daily_files()
    expected_dates = quality.trading_days(FIRST_LANDING_DATE, LAST_LANDING_DATE)
    return quality.calendar_gaps(with_shop(daily_files_df), expected_dates)


LANDING_CALENDAR_GAPS_SQL = f"""
    WITH {FILE_CTES}, expected AS (
        SELECT shop, unnest(generate_series(
                   DATE '{FIRST_LANDING_DATE}', DATE '{LAST_LANDING_DATE}', INTERVAL 1 DAY
               ))::DATE AS file_date
        FROM (SELECT DISTINCT shop FROM daily_files)
    )
    SELECT shop, min(file_date) AS gap_start, max(file_date) AS gap_end, count(*) AS missing_days
    FROM (
        SELECT *, count(file_path) OVER (PARTITION BY shop ORDER BY file_date) AS files_so_far
        FROM expected LEFT JOIN daily_files USING (shop, file_date) WHERE isodow(file_date) <> 6
    )
    WHERE file_path IS NULL GROUP BY shop, files_so_far
"""


def delivery_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between file date and arrival for each shop's daily files."""
    files_df = _shop_folders(spark, data_dir).files.rows
    return quality.delivery_punctuality(with_shop(files_df))


DELIVERY_PUNCTUALITY_SQL = f"""
    WITH {FILE_CTES}
    SELECT shop, count(*) AS file_count, count(*) FILTER (delay > 1) AS late_files,
           avg(delay) AS mean_delay_days, max(delay) AS longest_delay_days,
           max(file_date) AS last_file_date
    FROM (SELECT *, modified_at::DATE - file_date AS delay FROM daily_files) GROUP BY shop
"""
