"""Sales aggregations by invoice, period and country, computed from the fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.values import is_finite
from tillbook.operators.cleaning import positive_sales, with_invoice_date
from tillbook.operators.frames import union_batches
from tillbook.storage import checkpoint, checkpoint_with_metrics


def invoice_totals(fact: DataFrame) -> DataFrame:
    """Aggregate positive sales per invoice: timestamps, customer, country, counts and totals."""
    return (
        positive_sales(fact)
        .groupBy("invoice_no")
        .agg(
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
            F.min("customer_id").alias("customer_id"),
            F.min("country").alias("country"),
            F.count("*").alias("line_count"),
            F.count_distinct("stock_code").alias("product_count"),
            F.try_sum("quantity").alias("total_quantity"),
            F.sum("sales_amount").alias("total_amount"),
        )
    )


def sales_rollup(fact: DataFrame) -> DataFrame:
    """Compute sales and exact distinct counts by month and country, by each alone, and overall."""
    # Pre-aggregate to invoice level, because the cube and distinct counts expand their input rows.
    month = month_start("invoice_date").alias("month_start")
    invoices = (
        positive_sales(fact)
        .groupBy(month, "country", "invoice_no", "customer_id")
        .agg(F.sum("sales_amount").alias("amount"))
    )
    total_sales = F.sum("amount")
    transaction_count = F.count_distinct("invoice_no")
    guest_sales = F.sum(F.when(F.isnull("customer_id"), F.col("amount")).otherwise(0.0))
    levels = F.lit(["month_country", "month", "country", "all"])
    aggregated = invoices.cube("month_start", "country").agg(
        total_sales.alias("total_sales_amount"),
        (guest_sales / total_sales).alias("guest_share"),
        transaction_count.alias("transaction_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        (total_sales / transaction_count).alias("average_invoice"),
        levels[F.grouping_id().cast("int")].alias("level"),
    )
    return aggregated.select("level", *aggregated.columns[:-1])


def daily_country_sales(fact: DataFrame) -> DataFrame:
    """Sum positive sales into ``day_amount`` by day and country."""
    grouped = positive_sales(fact).groupBy("invoice_date", "country")
    return grouped.agg(F.sum("sales_amount").alias("day_amount"))


def fill_trading_days(daily_sales: DataFrame) -> DataFrame:
    """Zero-fill each country's ``day_amount`` on days when only other countries had sales."""
    trading_days = daily_sales.agg(F.collect_set("invoice_date")).scalar()
    countries = (
        daily_sales.select("country").distinct().withColumn("days", trading_days)
    )
    zero_rows = countries.select(
        "country",
        F.explode("days").alias("invoice_date"),
        F.lit(0.0).alias("day_amount"),
    )
    grouped = union_batches(daily_sales, zero_rows).groupBy("invoice_date", "country")
    return grouped.agg(F.sum("day_amount").alias("day_amount"))


def country_sales_trend(fact: DataFrame) -> DataFrame:
    """Compute daily, trailing-week, month-to-date and week-over-week sales per country.

    Covers every trading day, meaning any day with a sale in any country. Window partitions are
    bounded by the number of calendar days.
    """
    country_window = Window.partitionBy("country").orderBy(F.unix_date("invoice_date"))
    month_window = Window.partitionBy("country", month_start("invoice_date")).orderBy(
        "invoice_date"
    )
    amount = F.sum("day_amount")
    return (
        fill_trading_days(checkpoint(daily_country_sales(fact)))
        .withColumn(
            "trailing_week_amount", amount.over(country_window.rangeBetween(-6, 0))
        )
        .withColumn("month_to_date_amount", amount.over(month_window))
        .withColumn(
            "week_earlier_amount", amount.over(country_window.rangeBetween(-7, -7))
        )
        .withColumn("week_ratio", F.try_divide("day_amount", "week_earlier_amount"))
    )


def monthly_sales_bridge(fact: DataFrame) -> DataFrame:
    """Decompose each country's month-over-month change in sales.

    The components are lost products, gained products, and volume and price effects for products
    sold in both months. The volume index times the price index is the latter group's growth factor.
    """
    month = month_start("invoice_date").alias("month")
    monthly_sales, bounds = checkpoint_with_metrics(
        positive_sales(fact.where("quantity > 0"))
        .groupBy(month, "country", "stock_code")
        .agg(
            F.sum("sales_amount").alias("amount"),
            F.expr("sum(double(quantity)) AS units"),
        ),
        first=F.min("month"),
        last=F.max("month"),
    )
    # Emit each row for its own month and as the next month's prior period to avoid a self-join.
    stacked = monthly_sales.selectExpr(
        "country",
        "stock_code",
        "stack(2, month, amount, units, NULL, NULL,"
        " add_months(month, 1), NULL, NULL, amount, units)"
        " AS (month_start, later, later_units, earlier, earlier_units)",
    ).where(
        (F.col("month_start") > bounds["first"])
        & (F.col("month_start") <= bounds["last"])
    )
    product_sales = stacked.groupBy("month_start", "country", "stock_code").agg(
        *(F.max(name).alias(name) for name in stacked.columns[3:])
    )

    def sum_if(amount: str, condition: str = "true") -> Column:
        return F.expr(f"coalesce(sum({amount}) FILTER (WHERE {condition}), 0d)")

    constant_price_sales = sum_if("later_units * (earlier / earlier_units)")
    return product_sales.groupBy("month_start", "country").agg(
        sum_if("earlier").alias("previous_amount"),
        sum_if("later").alias("current_amount"),
        sum_if("earlier", "later IS NULL").alias("lost_amount"),
        sum_if("later", "earlier IS NULL").alias("gained_amount"),
        constant_price_sales.alias("constant_price_amount"),
        F.try_divide(constant_price_sales, sum_if("earlier", "later > 0")).alias(
            "volume_index"
        ),
        F.try_divide(sum_if("later", "earlier > 0"), constant_price_sales).alias(
            "price_index"
        ),
    )


def day_totals(fact: DataFrame) -> DataFrame:
    """Compute daily control totals over all fact rows, including non-sales, to reconcile a load."""
    finite_amount = F.when(is_finite("sales_amount"), F.col("sales_amount")).otherwise(
        0.0
    )
    return (
        with_invoice_date(fact)
        .groupBy("invoice_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("invoice_no").alias("invoice_count"),
            F.try_sum("quantity").alias("total_quantity"),
            F.sum(finite_amount).alias("total_amount"),
        )
    )
