"""Queries on identified customers: RFM scores, cohort retention and distinct counts."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.derived import write_daily_sketches
from tillbook.operators import customers, sketches
from tillbook.plans.sql_terms import SALES_CTE
from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Warehouse


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.customer_rfm(read_table(spark, data_dir, "fact_lines"))


CUSTOMER_RFM_SQL = f"""
    WITH {SALES_CTE}, measures AS (
        SELECT customer_id,
               (SELECT max(invoice_date) FROM sales) - max(invoice_date) AS recency_days,
               count(DISTINCT invoice_no) AS frequency, sum(exact_amount)::DOUBLE AS monetary
        FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
    )
    SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
           1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
           1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m_score
    FROM measures
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by week of first purchase."""
    return customers.cohort_retention(read_table(spark, data_dir, "fact_lines"))


COHORT_RETENTION_SQL = f"""
    WITH {SALES_CTE}, cohorts AS (
        SELECT customer_id, date_trunc('week', min(invoice_date))::DATE AS cohort_week,
               count(*) OVER (PARTITION BY cohort_week) AS cohort_size
        FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
    )
    SELECT cohort_week, (invoice_date - cohort_week) // 7 AS week_offset, cohort_size,
           count(DISTINCT customer_id) AS active_customers,
           active_customers / cohort_size AS retention_rate, sum(sales_amount) AS total_sales_amount
    FROM sales JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3
"""


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches per country and estimate distinct customers and invoices from them."""
    fact = read_table(spark, data_dir, "fact_lines")
    daily_sketches = write_daily_sketches(Warehouse.scratch(spark), fact)
    return sketches.unique_customers_by_period(daily_sketches)
