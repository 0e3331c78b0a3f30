"""Runs of the fact table load and repair jobs, each in an isolated scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.sql_text import is_in_values
from tillbook.jobs import derived, loading, maintenance, quarantine
from tillbook.jobs.rebuild import rebuild_from_workbooks
from tillbook.operators.cleaning import exclude_cancellations
from tillbook.operators.marts import DAILY_SUMMARY
from tillbook.operators.sales import day_totals
from tillbook.operators.validation import loadable_rows
from tillbook.plans import sql_terms
from tillbook.plans.settings import (
    DATE_FORMATS,
    DELIVERY_DATE,
    LOAD_DATE,
    REPORTING_PERIOD,
)
from tillbook.plans.sql_terms import (
    DAILY_MART_SQL,
    FACT_COLUMNS_SQL,
    LANDED_CTES,
    RAW_FIELDS_SQL,
    TYPED_CTES,
    exact_amount_sql,
    sales_cte,
)
from tillbook.plans.trials import create_seeded_warehouse
from tillbook.sources.tables import read_table, table_path
from tillbook.sources.warehouse import Warehouse
from tillbook.storage import create_scratch_folder

_FILE_OUTCOME = ("file_path", "status", "rows_before", "rows_loaded", "amount_loaded")


def _landing_path(data_dir: str) -> str:
    return table_path(data_dir, "landing_files")


def create_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the date-partitioned fact table. Table creation is idempotent."""
    return day_totals(create_seeded_warehouse(spark, data_dir).fact_table().read())


CREATE_FACT_TABLE_SQL = sql_terms.day_totals_sql("fact_lines")


def append_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all loadable raw lines to the fact table and return its daily totals."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    loading.append_fact(
        warehouse, loadable_rows(read_table(spark, data_dir, "invoice_lines"))
    )
    return day_totals(warehouse.fact_table().read())


APPEND_FACT_SQL = f"""
    WITH {TYPED_CTES}, grown AS (SELECT {FACT_COLUMNS_SQL} FROM fact_lines UNION ALL SELECT {FACT_COLUMNS_SQL} FROM loadable)
    {sql_terms.day_totals_sql("grown")}
"""


def truncate_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the fact table and return its row counts before and after."""
    fact_table = create_seeded_warehouse(spark, data_dir).fact_table()
    rows_before = F.lit(fact_table.read().count()).cast("bigint").alias("rows_before")
    fact_table.truncate()
    return fact_table.read().agg(rows_before, F.count("*").alias("rows_after"))


TRUNCATE_FACT_SQL = (
    "SELECT count(*) AS rows_before, 0::BIGINT AS rows_after FROM fact_lines"
)


def load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one date's daily files to the fact table and return a per-file load report."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    report_df = loading.load_day(warehouse, _landing_path(data_dir), LOAD_DATE)
    table_row_count = warehouse.fact_table().read().agg(F.count("*")).scalar()
    return report_df.select(*_FILE_OUTCOME, table_row_count.alias("table_rows"))


LOAD_DAY_SQL = f"""
    WITH {LANDED_CTES}
    SELECT {", ".join(_FILE_OUTCOME)},
           (SELECT count(*) FROM fact_lines) + (sum(rows_loaded) OVER ())::BIGINT AS table_rows
    FROM verdicts WHERE file_date = '{LOAD_DATE}'
"""


def replace_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite one date partition from its daily files and return the table's daily totals."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    loading.replace_day(warehouse, _landing_path(data_dir), LOAD_DATE)
    return day_totals(warehouse.fact_table().read())


REPLACE_DAY_SQL = f"""
    WITH {LANDED_CTES}, replaced AS (
        SELECT {FACT_COLUMNS_SQL} FROM fact_lines WHERE invoice_ts::DATE <> '{LOAD_DATE}'
        UNION ALL
        SELECT {FACT_COLUMNS_SQL} FROM accepted WHERE file_date = '{LOAD_DATE}' AND invoice_date = file_date
    )
    {sql_terms.day_totals_sql("replaced")}
"""


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily files into a new fact table and return a per-file load report."""
    return loading.backfill(Warehouse.scratch(spark), _landing_path(data_dir)).select(
        *_FILE_OUTCOME
    )


BACKFILL_SQL = f"WITH {LANDED_CTES} SELECT {', '.join(_FILE_OUTCOME)} FROM verdicts"


def full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the fact table, reload all daily files and return the table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    loading.full_reload(warehouse, _landing_path(data_dir))
    return warehouse.fact_table().read()


FULL_RELOAD_SQL = (
    f"WITH {LANDED_CTES} SELECT {FACT_COLUMNS_SQL}, invoice_date FROM accepted"
)


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landing dates missing from the fact table and return every landing date's status."""
    return loading.resume_backfill(
        create_seeded_warehouse(spark, data_dir), _landing_path(data_dir)
    )


RESUME_BACKFILL_SQL = f"""
    WITH {LANDED_CTES}
    SELECT file_date, if(is_open, 'loaded', 'skipped') AS status, count(*) AS file_count,
           count(*) FILTER (is_open AND NOT is_accepted) AS rejected_files,
           if(is_open, sum(rows_before), 0)::BIGINT AS rows_before,
           if(is_open, sum(rows_loaded), 0)::BIGINT AS rows_loaded
    FROM (SELECT *, file_date NOT IN (SELECT invoice_ts::DATE FROM fact_lines) AS is_open
          FROM verdicts)
    GROUP BY file_date, is_open
"""


def serve_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the logged load requests and return a response for each."""
    requests_df = read_table(spark, data_dir, "load_requests")
    return loading.serve_load_requests(
        Warehouse.scratch(spark), _landing_path(data_dir), requests_df
    )


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid raw lines, quarantine the rest and return the quarantined rows."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    return quarantine.load_with_quarantine(Warehouse.scratch(spark), lines_df)


LOAD_WITH_QUARANTINE_SQL = f"""
    WITH {TYPED_CTES}
    SELECT source_file, file_date, line_no, {RAW_FIELDS_SQL},
           CASE WHEN cancelled THEN 'cancelled' WHEN units IS NULL THEN 'bad_quantity'
                WHEN price IS NULL THEN 'bad_price' WHEN instant IS NULL THEN 'bad_timestamp'
                WHEN invoice_no IS NULL OR stock_code IS NULL OR country IS NULL
                    THEN 'missing_required'
                WHEN units <> trunc(units) OR abs(units) >= 2 ** 63 THEN 'non_integer_quantity'
                ELSE 'bad_customer' END AS reason
    FROM typed WHERE NOT kept OR faulty
"""


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined lines from their invoice's valid lines and load those that validate."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    warehouse = Warehouse.scratch(spark)
    quarantine.load_with_quarantine(warehouse, exclude_cancellations(lines_df))
    return quarantine.replay_quarantine(warehouse)


REPLAY_QUARANTINE_SQL = f"""
    WITH {TYPED_CTES}, siblings AS (
        SELECT invoice_no,
               if(count(DISTINCT invoice_ts) = 1, min(invoice_ts), NULL) AS their_instant,
               if(count(DISTINCT country) = 1, min(country), NULL) AS their_country,
               count(DISTINCT coalesce(customer_id, '')) = 1 AS have_one_customer,
               min(customer_id) AS their_customer
        FROM loadable GROUP BY invoice_no
    ), mended AS (
        SELECT *, coalesce(instant, their_instant) AS new_instant,
               coalesce(country, their_country) AS new_country,
               customer_id IS NOT NULL AND customer IS NULL AS is_unreadable,
               coalesce(invoice_no || stock_code || new_country IS NOT NULL AND price IS NOT NULL
                        AND new_instant IS NOT NULL AND units = trunc(units)
                        AND abs(units) < 2 ** 63 AND (have_one_customer OR NOT is_unreadable),
                        false) AS passes
        FROM typed LEFT JOIN siblings USING (invoice_no)
        WHERE NOT cancelled AND (faulty OR NOT kept)
    )
    SELECT source_file, line_no, invoice_no, if(passes, 'loaded', 'held') AS status,
           if(passes, new_instant, NULL) AS invoice_ts, if(passes, new_country, NULL) AS country,
           if(passes, if(is_unreadable, their_customer, customer), NULL) AS customer_id,
           if(passes, units * price, NULL) AS sales_amount
    FROM mended
"""


def load_mixed_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily files, including slash-formatted timestamps, and return daily totals."""
    warehouse = Warehouse.scratch(spark)
    recovery = loading.load_mixed_dates(
        warehouse, _landing_path(data_dir), DATE_FORMATS
    )
    grouped_by_date = warehouse.fact_table().read().groupBy("invoice_date")
    totals_df = grouped_by_date.agg(
        F.count("*").alias("row_count"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.try_sum("quantity").alias("total_quantity"),
    )
    columns = [*totals_df.columns[:2], "recovered_rows", *totals_df.columns[2:]]
    return totals_df.join(recovery.days, "invoice_date").select(*columns)


def upsert_resent_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered invoices into the fact table and return its per-invoice totals."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    return maintenance.upsert_invoices(
        create_seeded_warehouse(spark, data_dir), lines_df
    )


UPSERT_RESENT_INVOICES_SQL = f"""
    WITH {sql_terms.typed_ctes("(SELECT DISTINCT * FROM invoice_lines)")}, merged AS (
        SELECT {FACT_COLUMNS_SQL}, if(invoice_no IN (SELECT invoice_no FROM fact_lines), 'replaced', 'inserted')
                   AS action
        FROM loadable
        QUALIFY rank() OVER (PARTITION BY invoice_no ORDER BY file_date DESC, source_file DESC) = 1
        UNION ALL
        SELECT {FACT_COLUMNS_SQL}, 'kept' FROM fact_lines ANTI JOIN loadable USING (invoice_no)
    )
    SELECT invoice_no, action, count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity,
           coalesce(sum({exact_amount_sql("sales_amount")}), 0)::DOUBLE AS total_amount
    FROM merged GROUP BY invoice_no, action
"""


def repair_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by loading a date more than once and return a per-date report."""
    return maintenance.repair_double_loads(create_seeded_warehouse(spark, data_dir))


REPAIR_DOUBLE_LOADS_SQL = """
    SELECT invoice_date, list_reduce(sizes, lambda a, b: gcd(a, b)) AS load_count,
           rows::BIGINT AS rows_before, (rows // load_count)::BIGINT AS rows_after,
           (units // load_count)::BIGINT AS quantity_after
    FROM (
        SELECT invoice_ts::DATE AS invoice_date, list(copies) AS sizes, sum(copies) AS rows,
               sum(copies * quantity) AS units
        FROM (SELECT *, count(*) AS copies FROM fact_lines GROUP BY ALL) GROUP BY 1
    )
"""


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one date's delivery and return the materialized mart with refreshed dates flagged."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    derived.write_daily_summary(warehouse)
    delivery_df = read_table(spark, data_dir, "invoice_lines").where(
        F.col("file_date") == DELIVERY_DATE
    )
    refreshed_dates = derived.refresh_daily_summary(warehouse, delivery_df)
    mart_df = derived.read_daily_summary(warehouse)
    return mart_df.withColumn(
        "refreshed", is_in_values("invoice_date", refreshed_dates, "date")
    )


REFRESH_DAILY_SUMMARY_SQL = f"""
    WITH {sql_terms.typed_ctes(f"invoice_lines WHERE file_date = '{DELIVERY_DATE}'")},
    {sales_cte(f"(SELECT {FACT_COLUMNS_SQL} FROM fact_lines UNION ALL SELECT {FACT_COLUMNS_SQL} FROM loadable)")}
    SELECT *, invoice_date IN (SELECT invoice_date FROM loadable) AS refreshed FROM ({DAILY_MART_SQL})
"""


def workbooks_to_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from the workbooks and return the daily summary by country."""
    source_path = table_path(data_dir, "workbooks")
    landing_path = create_scratch_folder(spark, "landing")
    result = rebuild_from_workbooks(
        Warehouse.scratch(spark), source_path, landing_path, REPORTING_PERIOD
    )
    return result.marts[DAILY_SUMMARY.view_name]
