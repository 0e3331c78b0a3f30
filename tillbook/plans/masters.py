"""Product and country master data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs import landing
from tillbook.operators import masters
from tillbook.operators.cleaning import filter_period
from tillbook.operators.running import with_position
from tillbook.plans.settings import REPORTING_PERIOD
from tillbook.plans.sql_terms import FILE_CTES, IN_PERIOD, TYPED_CTES, csv_lines_ctes
from tillbook.sources import master_csv
from tillbook.sources.landing import (
    landed_files,
    read_landing,
    read_shop_masters,
    with_shop,
)
from tillbook.sources.tables import read_table, table_path
from tillbook.storage import create_scratch_folder


def _read_period_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_period(read_table(spark, data_dir, "invoice_lines"), REPORTING_PERIOD)


def _round_trip_master(master_df: DataFrame, name: str) -> DataFrame:
    """Write a master list as CSV and read it back."""
    output_path = create_scratch_folder(master_df.sparkSession, "masters")
    master_csv.write_master_csv(master_df, output_path, name)
    return master_csv.read_master_csv(master_df.sparkSession, output_path, name)


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct stock code and description pairs in the reporting period's raw lines."""
    return _round_trip_master(
        masters.product_master(_read_period_lines(spark, data_dir)), "products"
    )


PRODUCT_MASTER_SQL = f"""
    WITH {TYPED_CTES} SELECT DISTINCT stock_code, description FROM typed WHERE {IN_PERIOD}
"""


def country_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct countries in the reporting period's raw lines, then rank them by name."""
    countries_df = _round_trip_master(
        masters.country_master(_read_period_lines(spark, data_dir)), "countries"
    )
    return with_position(countries_df, [F.asc_nulls_last("country")])


COUNTRY_MASTER_SQL = f"""
    WITH {TYPED_CTES}
    SELECT country, row_number() OVER (ORDER BY country NULLS LAST) AS position
    FROM typed WHERE {IN_PERIOD} GROUP BY country
"""


def write_master_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the central product list as sorted CSV and read it back."""
    return _round_trip_master(read_table(spark, data_dir, "product_list"), "products")


WRITE_MASTER_CSV_SQL = "SELECT stock_code, description FROM product_list"


def merge_master_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw products and countries into the central lists, flagging new and unused entries."""
    lines_df, products_df, countries_df = (
        read_table(spark, data_dir, name)
        for name in ("invoice_lines", "product_list", "country_list")
    )
    return landing.merge_master_lists(
        lines_df, products_df, countries_df, create_scratch_folder(spark, "masters")
    )


MERGE_MASTER_LISTS_SQL = """
    WITH used AS (
        SELECT 'product' AS master, stock_code AS entry, description, count(*) AS line_count
        FROM invoice_lines GROUP BY ALL
        UNION ALL SELECT 'country', country, NULL, count(*) FROM invoice_lines GROUP BY country
    ), listed AS (
        SELECT 'product' AS master, stock_code AS entry, description FROM product_list
        UNION SELECT 'country', country, NULL FROM country_list
    )
    SELECT coalesce(u.master, l.master) AS master, coalesce(u.entry, l.entry) AS entry,
           coalesce(u.description, l.description) AS description,
           coalesce(u.line_count, 0) AS line_count,
           CASE WHEN l.master IS NULL THEN 'added' WHEN u.master IS NULL THEN 'unseen'
                ELSE 'seen' END AS status
    FROM used u FULL JOIN listed l ON u.master = l.master AND u.entry IS NOT DISTINCT FROM l.entry
         AND u.description IS NOT DISTINCT FROM l.description
"""


def shop_master_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each shop's products that appear only in its daily files or only in its master list."""
    landing_path = table_path(data_dir, "landing_files")
    shop_masters_df = read_shop_masters(landed_files(spark, landing_path), "products")
    return masters.master_staleness(
        shop_masters_df, with_shop(read_landing(spark, landing_path))
    )


SHOP_MASTER_STALENESS_SQL = f"""
    WITH {FILE_CTES}, {csv_lines_ctes("files WHERE kind <> 'countries'")}, entries AS (
        SELECT shop, stock_code, description, bool_or(kind = 'products') AS listed,
               count(*) FILTER (kind = 'daily') AS lines
        FROM landed JOIN files USING (file_path) GROUP BY ALL
    )
    SELECT shop, count(*) FILTER (listed) AS listed_entries,
           count(*) FILTER (lines = 0) AS unused_entries,
           count(*) FILTER (NOT listed) AS unlisted_entries,
           sum(if(listed, 0, lines))::BIGINT AS unlisted_lines, sum(lines)::BIGINT AS line_count
    FROM entries GROUP BY shop
"""


def master_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per day whose product or country is missing from the central lists."""
    fact_df, products_df, countries_df = (
        read_table(spark, data_dir, name)
        for name in ("fact_lines", "product_list", "country_list")
    )
    return masters.master_coverage(fact_df, products_df, countries_df)


MASTER_COVERAGE_SQL = """
    SELECT invoice_ts::DATE AS invoice_date, count(*) AS row_count,
           count(*) FILTER (NOT has_code) AS unknown_code_rows,
           count(DISTINCT stock_code) FILTER (NOT has_code) AS unknown_codes,
           count(*) FILTER (has_code AND NOT has_pair) AS unknown_description_rows,
           count(*) FILTER (NOT has_country) AS unknown_country_rows
    FROM (
        SELECT *, EXISTS (FROM product_list p WHERE p.stock_code = f.stock_code) AS has_code,
               EXISTS (FROM product_list p WHERE p.stock_code = f.stock_code
                       AND p.description IS NOT DISTINCT FROM f.description) AS has_pair,
               EXISTS (FROM country_list c WHERE c.country = f.country) AS has_country
        FROM fact_lines f
    )
    GROUP BY 1
"""
