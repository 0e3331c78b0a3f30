"""CLI commands. Each reads its inputs, runs one job and returns the result to display, if any."""

import inspect
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import Period
from tillbook.jobs import (
    conforming,
    derived,
    loading,
    maintenance,
    profiling,
    quarantine,
    retention,
    star,
)
from tillbook.jobs import landing as landing_jobs
from tillbook.jobs.rebuild import rebuild_from_workbooks, publish_workbooks_to_raw_zone
from tillbook.models.forecast import forecast_daily_sales
from tillbook.models.recommendations import recommend_products
from tillbook.models.repeat_purchase import repeat_purchase_model
from tillbook.models.segments import customer_segments
from tillbook.models.unusual_invoices import unusual_invoices
from tillbook.operators import (
    baskets,
    centrality,
    customers,
    itemsets,
    products,
    reports,
    sales,
)
from tillbook.operators.marts import DAILY_SUMMARY, WEEKDAY_PATTERN, register_marts
from tillbook.operators.sketches import unique_customers_by_period
from tillbook.plans import named_queries
from tillbook.schema import DELIVERED_LINES_SCHEMA, FACT_SCHEMA, REQUESTS_SCHEMA
from tillbook.sources.landing import Landing, stream_shop_files
from tillbook.sources.master_csv import MASTER_COLUMNS, read_master_csv
from tillbook.sources.tables import read_parquet, stream_parquet
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import loading as streams
from tillbook.streaming.marts import start_daily_summary
from tillbook.streaming.products import start_product_master
from tillbook.streaming.quality import start_quality_monitor
from tillbook.streaming.visits import start_customer_visits
from tillbook.streaming.watch import file_statuses, start_load_watch

_daily = DAILY_SUMMARY.with_exact_amount
_weekdays = WEEKDAY_PATTERN.with_exact_amount

# Each report takes the fact DataFrame.
REPORTS = {
    "daily-totals": lambda fact_df: reports.daily_totals(_daily(fact_df)),
    "top-countries": lambda fact_df: reports.top_countries(_daily(fact_df)),
    "weekdays": lambda fact_df: reports.weekday_report(_weekdays(fact_df)),
    "dashboard": lambda fact_df: reports.dashboard_datasets(
        _daily(fact_df), _weekdays(fact_df)
    ),
    "control-totals": sales.day_totals,
    "invoices": sales.invoice_totals,
    "rollup": sales.sales_rollup,
    "country-trend": sales.country_sales_trend,
    "sales-bridge": sales.monthly_sales_bridge,
    "top-products": products.top_products_by_country,
    "abc-classes": products.product_abc_classes,
    "price-outliers": products.price_outliers,
    "price-history": products.product_price_history,
    "identity-groups": products.product_identity_groups,
    "pair-affinity": baskets.product_pair_affinity,
    "frequent-sets": itemsets.frequent_product_sets,
    "copurchase-rank": centrality.product_copurchase_rank,
    "rfm": customers.customer_rfm,
    "cohorts": customers.cohort_retention,
    "segments": customer_segments,
    "unusual-invoices": unusual_invoices,
}
# Each model takes the fact DataFrame and an exclusive training cutoff date.
MODELS = {
    "sales": forecast_daily_sales,
    "repeat-purchase": repeat_purchase_model,
    "recommendations": recommend_products,
}
# Each job takes a streaming DataFrame of raw lines and a warehouse.
LINE_STREAMS = {
    "daily-summary": start_daily_summary,
    "first-deliveries": streams.start_redelivery_filter,
    "quality": start_quality_monitor,
    "products": start_product_master,
}


def split_workbooks(
    spark: SparkSession,
    source: str,
    target: str,
    start: datetime,
    end: datetime,
    whole_end_day: bool = False,
) -> DataFrame:
    """Split workbooks into daily CSV files and the product and country master files."""
    return landing_jobs.split_workbooks(
        spark, source, target, Period.of(start, end, whole_end_day)
    )


def publish(spark: SparkSession, source: Landing, target: str) -> DataFrame:
    """Copy landed daily and master files to the raw zone, and report missing master files."""
    return landing_jobs.publish_landing_zone(spark, source, target)


def land(
    spark: SparkSession,
    source: str,
    landing: str,
    target: str,
    start: datetime,
    end: datetime,
    whole_end_day: bool = False,
) -> DataFrame:
    """Split workbooks into daily and master files, then publish and profile them."""
    period = Period.of(start, end, whole_end_day)
    return publish_workbooks_to_raw_zone(spark, source, landing, target, period)


def profile(spark: SparkSession, source: Landing, target: str) -> DataFrame:
    """Write a data profile of the landing zone and show its summary."""
    return profiling.profile_landing_zone(spark, source, target)["summary"]


def check_landing(
    spark: SparkSession, source: Landing, target: str, start: datetime, end: datetime
) -> DataFrame:
    """Write header, delivery delay and master data reports, and show each shop's missing dates."""
    return profiling.check_deliveries(spark, source, target, start.date(), end.date())[
        "gaps"
    ]


def load_day(warehouse: Warehouse, source: Landing, day: date) -> DataFrame:
    """Clean the files for one date and append them to the fact table."""
    return loading.load_day(warehouse, source, day)


def replace_day(warehouse: Warehouse, source: Landing, day: date) -> DataFrame:
    """Overwrite one date's fact table partition from the files for that date."""
    return loading.replace_day(warehouse, source, day)


def backfill(
    warehouse: Warehouse, source: Landing, days: list[date] | None = None
) -> DataFrame:
    """Append the files for multiple dates in one pass."""
    return loading.backfill(warehouse, source, days)


def resume_backfill(warehouse: Warehouse, source: Landing) -> DataFrame:
    """Load only the landed dates that are missing from the fact table."""
    return loading.resume_backfill(warehouse, source)


def full_reload(warehouse: Warehouse, source: Landing) -> DataFrame:
    """Overwrite the entire fact table from all files in the landing zone."""
    return loading.full_reload(warehouse, source)


def serve_requests(
    warehouse: Warehouse, source: Landing, requests: str, change_id: str | None = None
) -> DataFrame:
    """Process a log of load requests and return a response for each."""
    requests_df = read_parquet(warehouse.spark, requests, REQUESTS_SCHEMA)
    return loading.serve_load_requests(warehouse, source, requests_df, change_id)


def load_history(warehouse: Warehouse) -> DataFrame:
    """Show the fact table's load history, including loaded and rejected files."""
    return loading.read_load_history(warehouse)


def rebuild(
    warehouse: Warehouse,
    source: str,
    landing: str,
    start: datetime,
    end: datetime,
    whole_end_day: bool = False,
) -> DataFrame:
    """Run the full pipeline from workbooks to daily CSV files, the fact table and the marts."""
    period = Period.of(start, end, whole_end_day)
    return rebuild_from_workbooks(warehouse, source, landing, period).days


def load_with_quarantine(warehouse: Warehouse, lines: str) -> DataFrame:
    """Rebuild the fact table from valid raw lines and quarantine the invalid ones."""
    return quarantine.load_with_quarantine(
        warehouse, _read_lines(warehouse.spark, lines)
    )


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Repair quarantined lines from valid lines of the same invoice, and load those now valid."""
    return quarantine.replay_quarantine(warehouse)


def conform(warehouse: Warehouse, masters: str) -> DataFrame:
    """Standardize case and spacing of stock codes and countries, preferring master data values."""
    return conforming.conform_to_masters(
        warehouse, *_read_masters(warehouse.spark, masters)
    )


def build_star(warehouse: Warehouse, masters: str) -> DataFrame:
    """Write the sales table and add new product, country, customer and date dimension members."""
    return star.build_star_schema(warehouse, *_read_masters(warehouse.spark, masters))


def erase_customers(
    warehouse: Warehouse, source: Landing, unseen_since: date
) -> DataFrame:
    """Erase the IDs of lapsed customers from the fact table and the shops' daily files."""
    return retention.erase_lapsed_customers(warehouse, source, unseen_since)


def upsert_invoices(warehouse: Warehouse, lines: str) -> DataFrame:
    """Upsert incoming invoices into the fact table, replacing their earlier versions."""
    return maintenance.upsert_invoices(warehouse, _read_lines(warehouse.spark, lines))


def repair_double_loads(warehouse: Warehouse) -> DataFrame:
    """Remove duplicate loads for dates that were appended more than once."""
    return maintenance.repair_double_loads(warehouse)


def compact(warehouse: Warehouse) -> DataFrame:
    """Compact the small files created by appends to the fact table."""
    return maintenance.compact_fact_table(warehouse)


def store_summary(warehouse: Warehouse, days: list[date] | None = None) -> DataFrame:
    """Recompute the materialized mart of daily sales by country."""
    derived.write_daily_summary(warehouse, days)
    return derived.read_daily_summary(warehouse)


def refresh_summary(
    warehouse: Warehouse, lines: str, change_id: str | None = None
) -> DataFrame:
    """Append a batch of raw lines and refresh the affected dates in the materialized mart."""
    derived.refresh_daily_summary(
        warehouse, _read_lines(warehouse.spark, lines), change_id
    )
    return derived.read_daily_summary(warehouse)


def store_sketches(warehouse: Warehouse, days: list[date] | None = None) -> DataFrame:
    """Store daily sketches; estimate distinct customers and invoices by week, month and overall."""
    sketches_df = derived.write_daily_sketches(
        warehouse, warehouse.fact_table().read(days)
    )
    return unique_customers_by_period(sketches_df)


def store_products(warehouse: Warehouse, masters: str) -> DataFrame:
    """Rebuild the product dimension with one row and one canonical name per stock code."""
    product_master_df = read_master_csv(warehouse.spark, masters, "products")
    return derived.write_product_dimension(
        warehouse, warehouse.fact_table().read(), product_master_df
    )


def merge_masters(spark: SparkSession, lines: str, masters: str) -> DataFrame:
    """Merge products and countries from raw lines into the master data."""
    return landing_jobs.merge_master_lists(
        _read_lines(spark, lines), *_read_masters(spark, masters), masters
    )


def publish_marts(warehouse: Warehouse) -> DataFrame:
    """Create or replace both mart views and show the daily summary by country."""
    views = register_marts(
        warehouse.spark, warehouse.fact_table().name, warehouse.namespace
    )
    return views[DAILY_SUMMARY.view_name]


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Query the transactions table and the v_daily_summary and v_weekday_pattern views."""
    publish_marts(warehouse)
    warehouse.spark.catalog.setCurrentDatabase(warehouse.namespace)
    return warehouse.spark.sql(statement)


def report(warehouse: Warehouse, report: str) -> DataFrame:
    """Compute a report on sales, products or customers from the fact table."""
    return REPORTS[report](warehouse.fact_table().read())


def predict(warehouse: Warehouse, model: str, cutoff: date) -> DataFrame:
    """Train a model on fact rows before the cutoff date and generate predictions."""
    return MODELS[model](warehouse.fact_table().read(), cutoff)


def stream_files(
    warehouse: Warehouse,
    source: Landing,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Stream incoming daily files into the fact table, loading each exactly once."""
    streams.start_file_loader(
        source, warehouse, every, files_per_batch
    ).awaitTermination()


def stream_lines(
    warehouse: Warehouse,
    stream: str,
    lines: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Incrementally update a table from a stream of raw lines."""
    lines_stream = stream_parquet(
        warehouse.spark, lines, DELIVERED_LINES_SCHEMA, files_per_batch
    )
    LINE_STREAMS[stream](lines_stream, warehouse, every).awaitTermination()


def stream_visits(
    warehouse: Warehouse,
    source: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Incrementally update customer visits from a Parquet stream of fact rows."""
    fact_stream = stream_parquet(warehouse.spark, source, FACT_SCHEMA, files_per_batch)
    start_customer_visits(fact_stream, warehouse, every).awaitTermination()


def watch_loads(
    warehouse: Warehouse, source: Landing, requests: str, every: str | None = None
) -> DataFrame:
    """Match incoming daily files to incoming load requests and show each file's status."""
    files_stream = stream_shop_files(warehouse.spark, source).rows
    requests_stream = stream_parquet(warehouse.spark, requests, REQUESTS_SCHEMA)
    start_load_watch(files_stream, requests_stream, warehouse, every).awaitTermination()
    return file_statuses(warehouse)


def queries(spark: SparkSession) -> DataFrame:
    """List the named queries."""
    descriptions = [
        (name, inspect.getdoc(named_query.run))
        for name, named_query in named_queries().items()
    ]
    return spark.createDataFrame(descriptions, "name string, purpose string")


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a named query over a directory of Parquet tables without modifying them."""
    if name not in named_queries():
        raise ValueError(f"there is no query named {name}")
    return named_queries()[name].run(spark, data)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, DELIVERED_LINES_SCHEMA)


def _read_masters(spark: SparkSession, masters_dir: str) -> list[DataFrame]:
    return [read_master_csv(spark, masters_dir, name) for name in MASTER_COLUMNS]


COMMANDS = (
    split_workbooks,
    publish,
    land,
    profile,
    check_landing,
    load_day,
    replace_day,
    backfill,
    resume_backfill,
    full_reload,
    serve_requests,
    load_history,
    rebuild,
    load_with_quarantine,
    replay_quarantine,
    conform,
    build_star,
    erase_customers,
    upsert_invoices,
    repair_double_loads,
    compact,
    store_summary,
    refresh_summary,
    store_sketches,
    store_products,
    merge_masters,
    publish_marts,
    sql,
    report,
    predict,
    stream_files,
    stream_lines,
    stream_visits,
    watch_loads,
    queries,
    query,
)
