"""The two sales marts, as DataFrames and as catalog views.

A persistent view requires SQL text, so each mart is defined once in SQL and both forms use it.
In addition to its published columns, each mart has ``exact_sales_amount``, an order-independent
total that reports use for ranking and rounding. It is pruned from the plan when not selected.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import WEEKDAYS, utc_day_sql
from tillbook.functions.money import IS_SALE_SQL, exact_sum_sql
from tillbook.operators.cleaning import with_invoice_date

_SUNDAY_FIRST = ", ".join(f"'{name}'" for name in (WEEKDAYS[-1], *WEEKDAYS[:-1]))


@dataclass(frozen=True)
class Mart:
    """A SQL aggregation over the fact table, which ``definition`` references as ``{fact}``."""

    view_name: str
    definition: str
    presented_by: str

    def with_exact_amount(self, fact: DataFrame) -> DataFrame:
        """Return the unsorted mart, including ``exact_sales_amount``, as input to reports."""
        return fact.sparkSession.sql(self.definition, fact=with_invoice_date(fact))

    def rows(self, fact: DataFrame) -> DataFrame:
        """Return the unsorted mart with only its published columns."""
        return self.with_exact_amount(fact).drop("exact_sales_amount")

    def publish(self, spark: SparkSession, table: str, namespace: str) -> DataFrame:
        """Create or replace the view over a fact table and return it as a DataFrame.

        The view is not materialized, so it reflects later loads without being recreated.
        """
        source = table
        if "invoice_date" not in spark.table(table).columns:
            source = (
                f"(SELECT *, {utc_day_sql('invoice_ts')} AS invoice_date FROM {table})"
            )
        view = f"{namespace}.{self.view_name}"
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * EXCEPT (exact_sales_amount)"
            f" FROM ({self.definition.format(fact=source)}) ORDER BY {self.presented_by}"
        )
        return spark.table(view)


DAILY_SUMMARY = Mart(
    view_name="v_daily_summary",
    definition=f"""
        SELECT invoice_date, country,
               sum(sales_amount) AS total_sales_amount,
               try_cast(try_sum(quantity) AS BIGINT) AS total_quantity,
               count(DISTINCT invoice_no) AS transaction_count,
               count(DISTINCT customer_id) AS unique_customers,
               {exact_sum_sql()} AS exact_sales_amount
        FROM {{fact}} WHERE {IS_SALE_SQL} GROUP BY ALL
    """,
    presented_by="invoice_date, total_sales_amount DESC, country",
)

WEEKDAY_PATTERN = Mart(
    view_name="v_weekday_pattern",
    definition=f"""
        SELECT elt(weekday, {_SUNDAY_FIRST}) AS day_of_week,
               CAST(weekday AS BIGINT) AS day_num,
               sum(sales_amount) AS total_sales_amount,
               count(DISTINCT invoice_no) AS transaction_count,
               {exact_sum_sql()} AS exact_sales_amount
        FROM (SELECT *, dayofweek(invoice_date) AS weekday FROM {{fact}} WHERE {IS_SALE_SQL})
        GROUP BY weekday
    """,
    presented_by="day_num",
)


def daily_summary(fact: DataFrame) -> DataFrame:
    """Aggregate sales, quantity, distinct invoices and known customers by day and country."""
    return DAILY_SUMMARY.rows(fact)


def weekday_pattern(fact: DataFrame) -> DataFrame:
    """Aggregate sales and invoices by weekday (Sunday = 1), omitting weekdays without sales."""
    return WEEKDAY_PATTERN.rows(fact)


def register_marts(
    spark: SparkSession, table: str, namespace: str
) -> dict[str, DataFrame]:
    """Publish both marts over a fact table and return the views keyed by name."""
    marts = (DAILY_SUMMARY, WEEKDAY_PATTERN)
    return {mart.view_name: mart.publish(spark, table, namespace) for mart in marts}
