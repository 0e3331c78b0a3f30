"""The daily and weekday marts over ``fact_lines``, and their downstream reports and charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import marts, reports
from tillbook.operators.frames import union_batches
from tillbook.operators.marts import DAILY_SUMMARY, WEEKDAY_PATTERN
from tillbook.plans.sql_terms import DAILY_MART_SQL, SALES_CTE
from tillbook.schema import FACT_SCHEMA
from tillbook.sources.tables import read_table, table_path
from tillbook.sources.warehouse import Warehouse


def _register_fact_table(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Register ``fact_lines`` in the catalog and return the table name and a new view namespace."""
    warehouse = Warehouse.scratch(spark)
    table_name = warehouse.attach(
        "transactions", FACT_SCHEMA, table_path(data_dir, "fact_lines")
    )
    return table_name, warehouse.namespace


def _daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return DAILY_SUMMARY.with_exact_amount(read_table(spark, data_dir, "fact_lines"))


def _weekday_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return WEEKDAY_PATTERN.with_exact_amount(read_table(spark, data_dir, "fact_lines"))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of sales, quantity, invoices and known customers by day and country."""
    return DAILY_SUMMARY.publish(spark, *_register_fact_table(spark, data_dir))


DAILY_SUMMARY_SQL = f"WITH {SALES_CTE} {DAILY_MART_SQL}"


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of sales and invoices by weekday."""
    return WEEKDAY_PATTERN.publish(spark, *_register_fact_table(spark, data_dir))


WEEKDAY_PATTERN_SQL = f"""
    WITH {SALES_CTE}
    SELECT dayname(invoice_date) AS day_of_week, dayofweek(invoice_date) + 1 AS day_num,
           sum(sales_amount) AS total_sales_amount, count(DISTINCT invoice_no) AS transaction_count
    FROM sales GROUP BY 1, 2
"""


def register_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both views and return their row counts and sales totals. The totals should match."""
    views = marts.register_marts(spark, *_register_fact_table(spark, data_dir))
    agg_exprs = F.count("*").alias("row_count"), F.sum("total_sales_amount").alias(
        "total_amount"
    )
    return union_batches(
        *(
            view_df.agg(F.lit(name).alias("view_name"), *agg_exprs)
            for name, view_df in views.items()
        )
    )


REGISTER_MARTS_SQL = f"""
    SELECT 'v_daily_summary' AS view_name, count(*) AS row_count,
           sum(total_sales_amount) AS total_amount
    FROM ({DAILY_SUMMARY_SQL})
    UNION ALL
    SELECT 'v_weekday_pattern', count(*), sum(total_sales_amount) FROM ({WEEKDAY_PATTERN_SQL})
"""


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales and the distinct country count per day."""
    return reports.daily_totals(_daily_mart(spark, data_dir))


DAILY_TOTALS_SQL = f"""
    WITH {SALES_CTE}
    SELECT invoice_date, count(DISTINCT country) AS country_count,
           round(sum(exact_amount), 2)::DOUBLE AS daily_total
    FROM sales GROUP BY invoice_date
"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by sales, with their transaction counts."""
    return reports.top_countries(_daily_mart(spark, data_dir))


TOP_COUNTRIES_SQL = f"""
    WITH {SALES_CTE}
    SELECT country, round(sum(exact_amount), 2)::DOUBLE AS country_total,
           count(DISTINCT (invoice_date, invoice_no)) AS transactions,
           row_number() OVER (ORDER BY country_total DESC, country) AS position
    FROM sales GROUP BY country QUALIFY position <= 10
"""


def weekday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rounded sales and invoice counts per weekday, starting with Sunday."""
    return reports.weekday_report(_weekday_mart(spark, data_dir))


WEEKDAY_REPORT_SQL = f"""
    WITH {SALES_CTE}
    SELECT dayname(invoice_date) AS day_of_week, dayofweek(invoice_date) + 1 AS day_num,
           round(sum(exact_amount), 2)::DOUBLE AS sales,
           count(DISTINCT invoice_no) AS transaction_count
    FROM sales GROUP BY 1, 2
"""


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart series of quantity sold per country, in descending order."""
    return reports.chart_series(
        _daily_mart(spark, data_dir), "country", "total_quantity"
    )


CHART_SERIES_SQL = f"""
    WITH {SALES_CTE}
    SELECT row_number() OVER (ORDER BY sum(quantity) DESC, country) AS position, country AS label,
           sum(quantity)::DOUBLE AS value
    FROM sales GROUP BY country
"""


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales chart series by date, by weekday and for the top ten countries."""
    return reports.dashboard_datasets(
        _daily_mart(spark, data_dir), _weekday_mart(spark, data_dir)
    )


DASHBOARD_DATASETS_SQL = f"""
    WITH {SALES_CTE}
    SELECT 'by_date' AS chart, row_number() OVER (ORDER BY invoice_date) AS position,
           invoice_date::VARCHAR AS label, sum(exact_amount)::DOUBLE AS total_sales_amount
    FROM sales GROUP BY invoice_date
    UNION ALL
    SELECT 'by_weekday', row_number() OVER (ORDER BY min(dayofweek(invoice_date))),
           dayname(invoice_date), sum(exact_amount)::DOUBLE
    FROM sales GROUP BY dayname(invoice_date)
    UNION ALL
    SELECT 'top_countries', row_number() OVER (ORDER BY sum(exact_amount) DESC, country) AS place,
           country, sum(exact_amount)::DOUBLE
    FROM sales GROUP BY country QUALIFY place <= 10
"""
