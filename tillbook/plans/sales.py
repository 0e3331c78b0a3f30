"""Sales and cancellation queries by invoice, period and country."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cancellations, sales
from tillbook.plans.sql_terms import SALES_CTE, TYPED_CTES, exact_amount_sql
from tillbook.sources.tables import read_table


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoice with its customer, basket size and total amount."""
    return sales.invoice_totals(read_table(spark, data_dir, "fact_lines"))


INVOICE_TOTALS_SQL = f"""
    WITH {SALES_CTE}
    SELECT invoice_no, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
           min(customer_id) AS customer_id, min(country) AS country, count(*) AS line_count,
           count(DISTINCT stock_code) AS product_count, sum(quantity)::BIGINT AS total_quantity,
           sum(sales_amount) AS total_amount
    FROM sales GROUP BY invoice_no
"""


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, guest share and exact distinct counts over a month and country cube."""
    return sales.sales_rollup(read_table(spark, data_dir, "fact_lines"))


SALES_ROLLUP_SQL = f"""
    WITH {SALES_CTE}
    SELECT ['month_country', 'month', 'country', 'all'][grouping(month_start, country) + 1]
               AS level,
           month_start, country, sum(sales_amount) AS total_sales_amount,
           sum(if(customer_id IS NULL, sales_amount, 0)) / total_sales_amount AS guest_share,
           count(DISTINCT invoice_no) AS transaction_count,
           count(DISTINCT customer_id) AS unique_customers,
           total_sales_amount / transaction_count AS average_invoice
    FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS month_start FROM sales)
    GROUP BY CUBE (month_start, country) HAVING count(*) > 0
"""


def country_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales by country with rolling 7-day, month-to-date and 7-day lag amounts."""
    return sales.country_sales_trend(read_table(spark, data_dir, "fact_lines"))


COUNTRY_SALES_TREND_SQL = f"""
    WITH {SALES_CTE}, series AS (
        SELECT invoice_date, country, coalesce(sum(sales_amount), 0) AS amount
        FROM (SELECT country, unnest((SELECT list(DISTINCT invoice_date) FROM sales))
                  AS invoice_date
              FROM (SELECT DISTINCT country FROM sales))
        LEFT JOIN sales USING (invoice_date, country) GROUP BY 1, 2
    )
    SELECT s.invoice_date, country, s.amount AS day_amount,
           sum(e.amount) FILTER (s.invoice_date - e.invoice_date < 7) AS trailing_week_amount,
           sum(e.amount) FILTER (e.invoice_date >= date_trunc('month', s.invoice_date))
               AS month_to_date_amount,
           sum(e.amount) FILTER (s.invoice_date - e.invoice_date = 7) AS week_earlier_amount,
           s.amount / nullif(week_earlier_amount, 0) AS week_ratio
    FROM series s JOIN series e USING (country)
    WHERE e.invoice_date <= s.invoice_date GROUP BY 1, 2, 3
"""


def monthly_sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's month-over-month sales change into price, volume and assortment."""
    return sales.monthly_sales_bridge(read_table(spark, data_dir, "fact_lines"))


MONTHLY_SALES_BRIDGE_SQL = f"""
    WITH {SALES_CTE}, later AS (
        SELECT date_trunc('month', invoice_date)::DATE AS month_start, country, stock_code,
               sum(sales_amount) AS amount, sum(quantity) AS units
        FROM sales WHERE quantity > 0 GROUP BY ALL
    ), earlier AS (
        SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM later
    )
    SELECT month_start, country, coalesce(sum(earlier.amount), 0) AS previous_amount,
           coalesce(sum(later.amount), 0) AS current_amount,
           coalesce(sum(earlier.amount) FILTER (later.units IS NULL), 0) AS lost_amount,
           coalesce(sum(later.amount) FILTER (earlier.units IS NULL), 0) AS gained_amount,
           coalesce(sum(later.units * earlier.amount / earlier.units), 0) AS constant_price_amount,
           constant_price_amount / sum(earlier.amount) FILTER (later.units > 0) AS volume_index,
           sum(later.amount) FILTER (earlier.units > 0) / constant_price_amount AS price_index
    FROM later FULL JOIN earlier USING (month_start, country, stock_code)
    WHERE month_start > (SELECT min(month_start) FROM later)
      AND month_start <= (SELECT max(month_start) FROM later)
    GROUP BY month_start, country
"""


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation line to the purchase it most likely reverses."""
    return cancellations.match_cancellations(
        read_table(spark, data_dir, "invoice_lines")
    )


MATCH_CANCELLATIONS_SQL = f"""
    WITH {TYPED_CTES}, usable AS (
        FROM typed WHERE invoice_no IS NOT NULL AND units IS NOT NULL AND instant IS NOT NULL
    )
    SELECT c.source_file, c.line_no, c.invoice_no, c.stock_code, c.instant AS cancelled_ts,
           s.invoice_no AS sale_invoice_no, s.instant AS sale_ts, s.units AS sale_quantity,
           abs(c.units) > s.units AS exceeds_sale
    FROM (FROM usable WHERE cancelled) c LEFT JOIN LATERAL (
        FROM usable p
        WHERE NOT p.cancelled AND p.units > 0 AND p.customer = c.customer
              AND p.stock_code = c.stock_code AND p.instant <= c.instant
        ORDER BY p.instant DESC, p.invoice_no DESC, p.units DESC LIMIT 1
    ) s ON true
"""


def net_sales_by_day_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross sales, cancellations and net sales by day and country."""
    return cancellations.net_sales_by_day_country(
        read_table(spark, data_dir, "invoice_lines")
    )


NET_SALES_BY_DAY_COUNTRY_SQL = f"""
    WITH {TYPED_CTES}
    SELECT invoice_date, country, sum(if(cancelled, 0, amount))::DOUBLE AS gross_amount,
           sum(if(cancelled, amount, 0))::DOUBLE AS cancelled_amount,
           count(*) FILTER (cancelled) AS cancelled_rows,
           sum(if(cancelled, -amount, amount))::DOUBLE AS net_amount
    FROM (SELECT *, {exact_amount_sql("abs(units * price)")} AS amount FROM typed)
    WHERE complete AND (cancelled OR units * price > 0) GROUP BY 1, 2
"""
