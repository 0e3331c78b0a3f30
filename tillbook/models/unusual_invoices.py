"""Rank invoices for review by an outlier score based on empirical tail probabilities.

The method follows ECOD (Li et al., 2022). It is unsupervised and non-parametric, and each score
decomposes into per-feature contributions.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import exact_sum
from tillbook.functions.values import is_finite
from tillbook.operators.products import median_prices
from tillbook.operators.running import with_position
from tillbook.operators.skew import Lookup, join_lookups
from tillbook.session import run_concurrently
from tillbook.storage import checkpoint

# All features are log-scaled, and higher values indicate a more unusual invoice.
FEATURES = (
    "many_lines",
    "high_value",
    "large_for_customer",
    "bulk_quantity",
    "odd_price",
    "odd_hour",
    "rare_products",
)
_INVOICE_COLUMNS = (
    "invoice_no",
    "first_ts",
    "customer_id",
    "line_count",
    "total_amount",
)

# Features are logarithms of doubles, so a fixed bin width gives a bounded number of bins.
_BIN_WIDTH = 0.02
# A non-positive or non-finite price counts as off by a factor of five: a free item is unusual,
# but less so than a misplaced decimal point.
_NON_POSITIVE_PRICE_ERROR = math.log(5)
_HOURS_PER_WEEK = 168


def unusual_invoices(fact: DataFrame) -> DataFrame:
    """Rank all invoices by outlier score, with ``position`` 1 for the most unusual.

    ``<feature>_score`` is ``-ln`` of the fraction of invoices at least as extreme in that feature,
    and ``reason`` names the highest-scoring feature. ``score`` is the highest feature score plus
    1/20 of their sum. The size features are correlated, so a plain sum would rank large but
    ordinary orders at the top.
    """
    features = _with_context_features(checkpoint(_build_invoice_features(fact)))
    binned = features.unpivot(
        list(_INVOICE_COLUMNS), list(FEATURES), "trait", "value"
    ).withColumn("bin", F.rint(F.col("value") / _BIN_WIDTH))
    scored = (
        Lookup.of(_tail_scores(binned), "trait", "bin")
        .join_to(binned)
        .groupBy(*_INVOICE_COLUMNS)
        .agg(
            *(
                F.expr(f"max(tail) FILTER (WHERE trait = '{name}') AS {name}")
                for name in FEATURES
            )
        )
    )
    top_feature = F.greatest(
        *(F.expr(f"struct({name} AS tail, '{name}' AS name)") for name in FEATURES)
    )
    explained = scored.select(
        *_INVOICE_COLUMNS,
        (top_feature["tail"] + sum(map(F.col, FEATURES)) / 20).alias("score"),
        top_feature["name"].alias("reason"),
        *(F.col(name).alias(f"{name}_score") for name in FEATURES),
    )
    return with_position(checkpoint(explained), [F.desc("score"), F.asc("invoice_no")])


def _build_invoice_features(fact: DataFrame) -> DataFrame:
    """Build invoice features relative to each product's typical price, quantity and frequency."""
    log_quantity = F.log1p(F.abs(F.col("quantity").cast("double")))
    product_stats = fact.groupBy("stock_code").agg(
        F.round(F.avg(log_quantity), 6).alias("usual_quantity"),
        F.count("*").alias("product_lines"),
    )
    product_lookups = run_concurrently(
        fact.sparkSession,
        partial(Lookup.of, product_stats, "stock_code"),
        lambda: Lookup.of(median_prices(fact), "stock_code"),
    )
    price_error = F.when(
        is_finite("unit_price"), F.abs(F.log("unit_price") - F.log("median_price"))
    )
    return (
        join_lookups(fact, product_lookups, "left")
        .groupBy("invoice_no")
        .agg(
            F.min("invoice_ts").alias("first_ts"),
            F.min("customer_id").alias("customer_id"),
            F.count("*").alias("line_count"),
            exact_sum().cast("double").alias("total_amount"),
            F.log(F.count("*")).alias("many_lines"),
            F.log1p(exact_sum("abs(sales_amount)")).alias("high_value"),
            F.max(log_quantity - F.col("usual_quantity")).alias("bulk_quantity"),
            F.max(F.coalesce(price_error, F.lit(_NON_POSITIVE_PRICE_ERROR))).alias(
                "odd_price"
            ),
            F.avg(-F.log("product_lines")).alias("rare_products"),
        )
    )


def _with_context_features(invoices: DataFrame) -> DataFrame:
    """Add features for hour-of-week rarity and invoice value relative to the customer's average."""
    hour = F.pmod(F.floor(F.unix_seconds("first_ts") / 3600), _HOURS_PER_WEEK).alias(
        "hour"
    )
    hour_rarity = invoices.groupBy(hour).agg((-F.log(F.count("*"))).alias("odd_hour"))
    customer_means = invoices.groupBy("customer_id").agg(
        F.round(F.avg("high_value"), 6).alias("usual")
    )
    return (
        Lookup.of(customer_means, "customer_id")
        .join_to(invoices.select("*", hour), "left")
        .join(F.broadcast(hour_rarity), "hour")
        .withColumn(
            "large_for_customer", F.zeroifnull(F.col("high_value") - F.col("usual"))
        )
    )


def _tail_scores(binned: DataFrame) -> DataFrame:
    feature_window = Window.partitionBy("trait")
    tail_count = F.sum("count").over(feature_window.orderBy(F.desc("bin")))
    tail_score = F.log(F.sum("count").over(feature_window) / tail_count).alias("tail")
    return binned.groupBy("trait", "bin").count().select("trait", "bin", tail_score)
