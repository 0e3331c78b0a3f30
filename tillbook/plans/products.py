"""Product analytics: the product dimension, sales rankings, pricing and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.derived import write_product_dimension
from tillbook.operators import baskets, centrality, itemsets, products
from tillbook.plans.sql_terms import BASKET_CTES, SALES_CTE
from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Warehouse


def _read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_lines")


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension, with one row and one canonical description per stock code."""
    product_list_df = read_table(spark, data_dir, "product_list")
    return write_product_dimension(
        Warehouse.scratch(spark), _read_fact(spark, data_dir), product_list_df
    )


PRODUCT_DIMENSION_SQL = f"""
    WITH {SALES_CTE}, best AS (
        SELECT DISTINCT ON (stock_code) stock_code, description AS sold_as
        FROM sales WHERE description IS NOT NULL GROUP BY 1, 2 ORDER BY count(*) DESC, description
    )
    SELECT stock_code, coalesce(min(sold_as), min(description)) AS description,
           count(DISTINCT description) AS description_count, count(invoice_ts) AS sale_rows,
           min(invoice_ts) AS first_sold, max(invoice_ts) AS last_sold,
           bool_or(invoice_ts IS NULL) AS listed
    FROM (FROM sales UNION ALL BY NAME FROM product_list) LEFT JOIN best USING (stock_code)
    WHERE stock_code IS NOT NULL GROUP BY stock_code
"""


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by sales in each country."""
    return products.top_products_by_country(_read_fact(spark, data_dir))


TOP_PRODUCTS_BY_COUNTRY_SQL = f"""
    WITH {SALES_CTE}
    SELECT country,
           row_number() OVER (PARTITION BY country ORDER BY sum(exact_amount) DESC, stock_code)
               AS position,
           stock_code, sum(exact_amount)::DOUBLE AS total_sales_amount,
           sum(quantity)::BIGINT AS total_quantity, count(DISTINCT invoice_no) AS transaction_count,
           total_sales_amount / nullif(sum(sum(exact_amount)) OVER (PARTITION BY country), 0)
               AS country_share
    FROM sales GROUP BY country, stock_code QUALIFY position <= 10
"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by sales and assign ABC classes by cumulative share."""
    return products.product_abc_classes(_read_fact(spark, data_dir))


PRODUCT_ABC_CLASSES_SQL = f"""
    WITH {SALES_CTE}, ranked AS (
        SELECT *, row_number() OVER by_sales AS position, sum(total) OVER by_sales AS running,
               sum(total) OVER () AS overall
        FROM (SELECT stock_code, sum(exact_amount) AS total FROM sales GROUP BY 1)
        WINDOW by_sales AS (ORDER BY total DESC, stock_code)
    )
    SELECT stock_code, total::DOUBLE AS total_sales_amount, position,
           running::DOUBLE / overall::DOUBLE AS cumulative_share,
           CASE WHEN 100 * (running - total) < 80 * overall THEN 'A'
                WHEN 100 * (running - total) < 95 * overall THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows priced above four times, or below a quarter of, the product's median."""
    return products.price_outliers(_read_fact(spark, data_dir))


PRICE_OUTLIERS_SQL = """
    WITH priced AS (FROM fact_lines WHERE isfinite(unit_price) AND unit_price > 0), medians AS (
        SELECT stock_code, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
        FROM priced GROUP BY stock_code
    )
    SELECT invoice_no, stock_code, invoice_ts, quantity, unit_price, median_price,
           unit_price / median_price AS price_ratio
    FROM priced JOIN medians USING (stock_code)
    WHERE unit_price > 4 * median_price OR unit_price < median_price / 4
"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most frequent daily price as validity intervals (SCD Type 2)."""
    return products.product_price_history(_read_fact(spark, data_dir))


PRODUCT_PRICE_HISTORY_SQL = """
    WITH days AS (
        SELECT DISTINCT ON (stock_code, day) stock_code, invoice_ts::DATE AS day, unit_price
        FROM fact_lines WHERE quantity > 0 AND isfinite(unit_price) AND unit_price > 0
        GROUP BY 1, 2, 3 ORDER BY count(*) DESC, unit_price
    ), runs AS (
        SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY day)
                  - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY day) AS run
        FROM days
    )
    SELECT stock_code, min(day) AS valid_from,
           lead(min(day)) OVER (PARTITION BY stock_code ORDER BY min(day)) AS valid_to,
           unit_price, count(*) AS selling_days
    FROM runs GROUP BY stock_code, unit_price, run
"""


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recoded or renamed products as connected components of codes sharing a description."""
    return products.product_identity_groups(_read_fact(spark, data_dir))


PRODUCT_IDENTITY_GROUPS_SQL = f"""
    WITH RECURSIVE {SALES_CTE}, names AS (
        SELECT DISTINCT stock_code, description FROM sales WHERE trim(description, ' ') <> ''
    ), reach AS (
        SELECT DISTINCT stock_code, stock_code AS other FROM sales
        UNION
        SELECT reach.stock_code, b.stock_code
        FROM reach JOIN names a ON a.stock_code = other JOIN names b USING (description)
    )
    SELECT stock_code, min(other) AS group_code, count(*) AS group_size FROM reach GROUP BY 1
"""


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur on at least three invoices, with confidence and lift."""
    return baskets.product_pair_affinity(_read_fact(spark, data_dir))


PRODUCT_PAIR_AFFINITY_SQL = f"""
    WITH {BASKET_CTES}, counted AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS n FROM items)
    SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS pair_invoices,
           a.n AS a_invoices, b.n AS b_invoices, count(*) / a.n AS confidence_a_to_b,
           count(*) / b.n AS confidence_b_to_a,
           count(*) * (SELECT count(DISTINCT invoice_no) FROM items) / (a.n * b.n) AS lift
    FROM counted a JOIN counted b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
    GROUP BY a.stock_code, b.stock_code, a.n, b.n HAVING count(*) >= 3
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent product itemsets, of any size."""
    return itemsets.frequent_product_sets(_read_fact(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank and degree in the co-purchase graph."""
    return centrality.product_copurchase_rank(_read_fact(spark, data_dir))
