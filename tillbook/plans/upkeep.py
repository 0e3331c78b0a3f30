"""Trial runs of the maintenance jobs: master data conformance, star schema and data retention."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import conforming, retention, star
from tillbook.plans.settings import RETENTION_CUTOFF
from tillbook.plans.sql_terms import LANDED_CTES, number_sql
from tillbook.plans.trials import create_landing_folder, create_seeded_warehouse
from tillbook.sources.tables import read_table


def _read_masters(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("product_list", "country_list")
    ]


def conform_to_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize case and spacing in stock codes and countries, and report on each variant."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    return conforming.conform_to_masters(warehouse, *_read_masters(spark, data_dir))


CONFORM_TO_MASTERS_SQL = """
    WITH entries(column_name, spelling, is_row) AS (
        SELECT 'stock_code', stock_code, true FROM fact_lines
        UNION ALL SELECT 'stock_code', stock_code, false FROM product_list
        UNION ALL SELECT 'country', country, true FROM fact_lines
        UNION ALL SELECT 'country', country, false FROM country_list
    ), spellings AS (
        SELECT column_name, spelling, count(*) FILTER (is_row) AS rows_before,
               NOT bool_and(is_row) AS is_listed
        FROM entries GROUP BY ALL
    )
    SELECT column_name, spelling, first(spelling) OVER best AS standard_value,
           first(is_listed) OVER best AS listed, rows_before,
           (sum(rows_before) OVER alike)::BIGINT AS standard_rows
    FROM spellings
    WINDOW alike AS (PARTITION BY column_name, lower(trim(spelling, ' '))),
           best AS (alike ORDER BY is_listed DESC, rows_before DESC, spelling)
    QUALIFY rows_before > 0
"""


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sales fact table and four dimensions, and return totals per dimension member."""
    return star.build_star_schema(
        create_seeded_warehouse(spark, data_dir), *_read_masters(spark, data_dir)
    )


def erase_lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase lapsed customer IDs from the fact table and daily files, and return daily counts."""
    stores = create_seeded_warehouse(spark, data_dir), create_landing_folder(
        spark, data_dir
    )
    return retention.erase_lapsed_customers(*stores, RETENTION_CUTOFF)


ERASE_LAPSED_CUSTOMERS_SQL = f"""
    WITH {LANDED_CTES}, stored AS (
        SELECT 'fact' AS store, invoice_ts::DATE AS record_date, customer_id FROM fact_lines
        UNION ALL SELECT 'landing', file_date, customer_id FROM landed
    ), judged AS (
        SELECT *, trunc({number_sql("customer_id")}) + 0 AS customer,
               customer IS NOT NULL
               AND max(record_date) OVER (PARTITION BY customer) < '{RETENTION_CUTOFF}' AS is_lapsed
        FROM stored
    )
    SELECT store, record_date, count(*) FILTER (is_lapsed) AS erased_rows, count(*) AS row_count,
           count(*) FILTER (is_lapsed OR customer_id IS NULL) AS guest_rows,
           count(DISTINCT customer) FILTER (NOT is_lapsed) AS customers_left
    FROM judged GROUP BY store, record_date
"""
