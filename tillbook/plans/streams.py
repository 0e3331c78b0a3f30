"""Trial runs of the streaming jobs. Each processes all available input and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.derived import read_daily_summary
from tillbook.operators.sales import day_totals
from tillbook.plans import sql_terms
from tillbook.plans.sql_terms import (
    DAILY_MART_SQL,
    LANDED_CTES,
    SALES_CTE,
    TYPED_CTES,
    sales_cte,
)
from tillbook.sources.tables import stream_table, table_path
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import loading, marts, products, quality, visits, watch


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily files as they arrive and return the fact table's daily totals."""
    source = table_path(data_dir, "landing_files")
    warehouse = Warehouse.scratch(spark)
    loading.start_file_loader(source, warehouse).awaitTermination()
    return day_totals(warehouse.fact_table().read())


STREAM_LOAD_FILES_SQL = f"WITH {LANDED_CTES} {sql_terms.day_totals_sql('accepted')}"


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the day-by-country mart from a stream of raw lines, including late data."""
    lines_df = stream_table(spark, data_dir, "invoice_lines")
    warehouse = Warehouse.scratch(spark)
    marts.start_daily_summary(lines_df, warehouse).awaitTermination()
    return read_daily_summary(warehouse, marts.MART_NAME)


STREAM_DAILY_SUMMARY_SQL = (
    f"WITH {TYPED_CTES}, {sales_cte('loadable')} {DAILY_MART_SQL}"
)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw lines from redelivered files."""
    lines_df = stream_table(spark, data_dir, "invoice_lines")
    warehouse = Warehouse.scratch(spark)
    loading.start_redelivery_filter(lines_df, warehouse).awaitTermination()
    return loading.first_deliveries_table(warehouse).read().select(*lines_df.columns)


STREAM_DROP_REDELIVERIES_SQL = "SELECT DISTINCT * FROM invoice_lines"


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly counts of guest rows and data quality issues as lines arrive."""
    lines_df = stream_table(spark, data_dir, "invoice_lines")
    warehouse = Warehouse.scratch(spark)
    quality.start_quality_monitor(lines_df, warehouse).awaitTermination()
    return quality.hourly_quality_table(warehouse).read().drop("year")


STREAM_QUALITY_MONITOR_SQL = f"""
    WITH {TYPED_CTES}
    SELECT date_trunc('hour', instant) AS hour_start, count(*) AS row_count,
           count(*) - count(customer_id) AS guest_rows,
           count(*) FILTER (cancelled) AS cancelled_rows,
           count(*) FILTER (units < 0) AS negative_quantity_rows,
           count(*) FILTER (price <= 0) AS nonpositive_price_rows,
           count(*) FILTER (units IS NULL OR price IS NULL) AS bad_number_rows
    FROM typed GROUP BY 1
"""


def stream_product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest description for each stock code from a stream of raw lines."""
    lines_df = stream_table(spark, data_dir, "invoice_lines")
    warehouse = Warehouse.scratch(spark)
    products.start_product_master(lines_df, warehouse).awaitTermination()
    return products.current_products(warehouse)


STREAM_PRODUCT_MASTER_SQL = f"""
    WITH {TYPED_CTES}
    SELECT stock_code,
           last(description ORDER BY instant, description) FILTER (description IS NOT NULL)
               AS description,
           min(instant) AS first_seen, max(instant) AS last_seen, count(*) AS line_count
    FROM typed WHERE stock_code IS NOT NULL AND instant IS NOT NULL GROUP BY stock_code
"""


def stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streaming sales into visits for each known customer."""
    fact_df = stream_table(spark, data_dir, "fact_lines")
    warehouse = Warehouse.scratch(spark)
    visits.start_customer_visits(fact_df, warehouse).awaitTermination()
    return visits.visits_table(warehouse).read().drop("visit_date")


STREAM_CUSTOMER_VISITS_SQL = f"""
    WITH {SALES_CTE}, paused AS (
        SELECT *, epoch_us(invoice_ts)
                  - lag(epoch_us(invoice_ts)) OVER (PARTITION BY customer_id ORDER BY invoice_ts)
                  > 30 * 60 * 1e6 AS is_new
        FROM sales WHERE customer_id IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY customer_id ORDER BY invoice_ts)
                      AS visit
        FROM paused
    )
    SELECT customer_id, min(invoice_ts) AS visit_start, max(invoice_ts) AS visit_end,
           count(*) AS line_count, count(DISTINCT invoice_no) AS invoice_count,
           sum(sales_amount) AS total_amount
    FROM numbered GROUP BY customer_id, visit
"""


def stream_load_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each daily file's load was requested once, repeatedly, too early or never."""
    streams = [
        stream_table(spark, data_dir, name)
        for name in ("landing_files", "load_requests")
    ]
    warehouse = Warehouse.scratch(spark)
    watch.start_load_watch(*streams, warehouse).awaitTermination()
    return watch.file_statuses(warehouse)
