"""Product dimension, sales rankings, price analysis and entity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import exact_sum
from tillbook.functions.values import is_finite
from tillbook.operators.cleaning import positive_sales, with_invoice_date
from tillbook.operators.components import connected_components
from tillbook.operators.frames import union_batches
from tillbook.operators.running import with_running
from tillbook.operators.skew import join_lookup
from tillbook.storage import checkpoint


def product_dimension(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per sold or listed stock code, with its most frequent sales description.

    Ties go to the description that sorts first. Master entries count as zero sales, so a
    master-only description is chosen only when none of the code's sales has a description.
    """
    sales = positive_sales(fact).select("stock_code", "description", "invoice_ts")
    master_entries = products.select(
        "stock_code", "description", F.lit(True).alias("listed")
    )
    description_stats = (
        union_batches(sales, master_entries)
        .where(F.isnotnull("stock_code"))
        .groupBy("stock_code", "description")
        .agg(
            F.count("invoice_ts").alias("sales"),
            F.min("invoice_ts").alias("first_sold"),
            F.max("invoice_ts").alias("last_sold"),
            F.count("listed").alias("listings"),
        )
    )
    sort_key = F.when(
        F.isnotnull("description"), F.struct(-F.col("sales"), "description")
    )
    return description_stats.groupBy("stock_code").agg(
        F.min(sort_key)["description"].alias("description"),
        F.count("description").alias("description_count"),
        F.sum("sales").alias("sale_rows"),
        F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"),
        (F.sum("listings") > 0).alias("listed"),
    )


def top_products_by_country(fact: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` stock codes by sales amount for each country.

    Spark applies the rank limit within each task before the shuffle, so skew by country is not a
    problem. The expensive distinct invoice count is computed only for the top products.
    """
    sales = positive_sales(fact)
    totals = checkpoint(
        sales.groupBy("country", "stock_code").agg(exact_sum().alias("total"))
    )
    rank_window = Window.partitionBy("country").orderBy(F.desc("total"), "stock_code")
    top_products = (
        totals.withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= limit)
        .join(
            totals.groupBy("country").agg(F.sum("total").alias("country_total")),
            "country",
        )
        .select(
            "country",
            F.col("position").cast("bigint"),
            "stock_code",
            F.col("total").cast("double").alias("total_sales_amount"),
            F.col("country_total").cast("double"),
        )
    )
    lines = sales.select("country", "stock_code", "invoice_no", "quantity")
    return (
        join_lookup(lines, top_products, ["country", "stock_code"])
        .groupBy(*top_products.columns)
        .agg(
            F.try_sum("quantity").alias("total_quantity"),
            F.count_distinct("invoice_no").alias("transaction_count"),
            F.try_divide("total_sales_amount", "country_total").alias("country_share"),
        )
        .drop("country_total")
    )


def product_abc_classes(
    fact: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank codes by sales and assign ABC classes by the cumulative share of higher-ranked codes."""
    totals = positive_sales(fact).groupBy("stock_code")
    totals = totals.agg(exact_sum().alias("total"), F.lit(1).alias("codes"))
    ranked = with_running(
        totals, ["total", "codes"], [F.desc("total"), F.asc("stock_code")]
    )
    running = F.col("running_total")
    overall = F.col("overall_total")
    scaled_prior_total = 100 * (running - F.col("total"))
    abc_class = (
        F.when(
            (scaled_prior_total == 0) | (scaled_prior_total < a_percent * overall), "A"
        )
        .when(scaled_prior_total < b_percent * overall, "B")
        .otherwise("C")
    )
    return ranked.select(
        "stock_code",
        F.col("total").cast("double").alias("total_sales_amount"),
        F.col("running_codes").alias("position"),
        F.try_divide(running.cast("double"), overall.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def median_prices(fact: DataFrame) -> DataFrame:
    """Return the exact median price per stock code, using the lower median for even counts."""
    counts = (
        _filter_valid_prices(fact)
        .groupBy("stock_code", "unit_price")
        .agg(F.count("*").alias("rows"))
    )
    ranked = with_running(counts, ["rows"], order=["unit_price"], by=["stock_code"])
    running = F.col("running_rows")
    overall = F.col("overall_rows")
    is_median = (2 * running >= overall) & (2 * (running - F.col("rows")) < overall)
    return ranked.where(is_median).selectExpr(
        "stock_code", "unit_price AS median_price"
    )


def price_outliers(fact: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return lines priced above ``median * factor`` or below ``median / factor`` for their code."""
    columns = ("invoice_no", "stock_code", "invoice_ts", "quantity", "unit_price")
    price = F.col("unit_price")
    median = F.col("median_price")
    return (
        join_lookup(
            _filter_valid_prices(fact).select(*columns),
            median_prices(fact),
            ["stock_code"],
        )
        .where((price > median * factor) | (price < median / factor))
        .select(*columns, median, (price / median).alias("price_ratio"))
    )


def product_price_history(fact: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per code, from ``valid_from`` to ``valid_to`` (exclusive).

    The daily price is the most frequent one, with ties going to the lowest. This leaves at most
    one row per code and day, so each window partition is bounded by the number of days.
    """
    daily_prices = (
        with_invoice_date(_filter_valid_prices(fact).where("quantity > 0"))
        .groupBy("stock_code", "invoice_date", "unit_price")
        .count()
        .groupBy("stock_code", "invoice_date")
        .agg(
            F.min(F.struct(-F.col("count"), "unit_price"))["unit_price"].alias(
                "unit_price"
            )
        )
    )
    code_window = Window.partitionBy("stock_code")
    date_window = code_window.orderBy("invoice_date")
    price_changes = daily_prices.withColumns(
        {
            "earlier_price": F.lag("unit_price").over(date_window),
            "days_before": F.row_number().over(date_window) - 1,
            "all_days": F.count("*").over(code_window),
        }
    ).where(~F.col("unit_price").eqNullSafe(F.col("earlier_price")))
    next_change_index = F.coalesce(F.lead("days_before").over(date_window), "all_days")
    return price_changes.select(
        "stock_code",
        F.col("invoice_date").alias("valid_from"),
        F.lead("invoice_date").over(date_window).alias("valid_to"),
        "unit_price",
        (next_change_index - F.col("days_before")).alias("selling_days"),
    )


def product_identity_groups(fact: DataFrame) -> DataFrame:
    """Group stock codes that are transitively linked by shared descriptions.

    Each code gets an edge only to the smallest code for each of its descriptions, so a widely
    shared description produces one edge per code rather than one per pair.
    """
    descriptions = checkpoint(
        positive_sales(fact).select("stock_code", "description").distinct()
    )
    non_blank = descriptions.where(F.trim("description") != "")
    shared = (
        non_blank.groupBy("description")
        .agg(F.min("stock_code").alias("first_code"), F.count("*").alias("codes"))
        .where("codes > 1")
    )
    edges = join_lookup(non_blank, shared, ["description"]).select(
        "stock_code", "first_code"
    )
    members = connected_components(edges).toDF("stock_code", "component")
    groups = members.groupBy("component").agg(
        F.min("stock_code").alias("group_code"), F.count("*").alias("group_size")
    )
    codes = descriptions.select("stock_code").distinct()
    return codes.join(
        join_lookup(members, groups, ["component"]), "stock_code", "left"
    ).select(
        "stock_code",
        F.coalesce("group_code", "stock_code").alias("group_code"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _filter_valid_prices(fact: DataFrame) -> DataFrame:
    return fact.where((F.col("unit_price") > 0) & is_finite("unit_price"))
