"""Recommend products using association rules mined from purchase history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import as_instant
from tillbook.operators.baskets import Baskets
from tillbook.operators.customers import customer_sales
from tillbook.operators.frames import union_batches
from tillbook.operators.running import with_position
from tillbook.operators.skew import Lookup, join_lookup, repeat_rows
from tillbook.session import run_concurrently
from tillbook.storage import checkpoint

# Pseudo-count added to each product's baskets, so a few chance matches cannot give high confidence.
_PRIOR_BASKETS = 5

_RULES_PER_BUCKET = 64


def recommend_products(
    fact: DataFrame,
    cutoff: date | datetime,
    count: int = 10,
    min_invoices: int = 3,
    min_confidence: float = 0.1,
) -> DataFrame:
    """Return the top unpurchased products for each customer with purchases before ``cutoff``.

    Each purchased product votes for the consequents of its rules, with more weight the more often
    the customer bought it. Remaining positions are filled by the products with the most customers.
    """
    history = customer_sales(fact.where(F.col("invoice_ts") < as_instant(cutoff)))
    invoice_count = F.count_distinct("invoice_no").alias("times")
    purchases = checkpoint(
        history.groupBy("customer_id", "stock_code").agg(invoice_count)
    )
    rule_candidates, popular_candidates = run_concurrently(
        fact.sparkSession,
        lambda: _apply_rules(
            purchases, _mine_association_rules(history, min_invoices, min_confidence)
        ),
        lambda: _recommend_popular(purchases, count),
    )
    candidates = (
        union_batches(purchases, rule_candidates, popular_candidates)
        .groupBy("customer_id", "stock_code")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("popularity").alias("popularity"),
            F.max("times").alias("times"),
        )
        .where(F.isnull("times"))
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc_nulls_last("votes"), F.asc_nulls_last("popularity"), "stock_code"
    )
    return (
        candidates.withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= count)
        .select("customer_id", F.col("position").cast("bigint"), "stock_code")
    )


def _mine_association_rules(
    history: DataFrame, min_invoices: int, min_confidence: float
) -> DataFrame:
    """Mine all baskets for rules that meet the minimum support and confidence."""
    directed_pairs = (
        Baskets.of(history)
        .pair_counts(min_invoices)
        .selectExpr(
            "pair_invoices",
            "stack(2, code_a, code_b, a_invoices, code_b, code_a, b_invoices)"
            " AS (stock_code, suggested, invoices)",
        )
    )
    confidence = (F.col("pair_invoices") / (F.col("invoices") + _PRIOR_BASKETS)).alias(
        "confidence"
    )
    rules = directed_pairs.select("stock_code", "suggested", confidence)
    return checkpoint(rules.where(F.col("confidence") >= min_confidence))


def _apply_rules(purchases: DataFrame, rules: DataFrame) -> DataFrame:
    """Return a vote per purchase and matching rule, salting the join for products with many rules."""
    bucket_count = F.ceil(F.count("*") / _RULES_PER_BUCKET).alias("part")
    buckets = Lookup.of(rules.groupBy("stock_code").agg(bucket_count), "stock_code")
    salted_rules = buckets.join_to(rules).withColumn(
        "part", F.pmod(F.xxhash64("suggested"), "part") + 1
    )
    # Integer sums are order-independent, which keeps tie-breaking deterministic across runs.
    votes = F.ceil(1e6 * F.sqrt("times") * F.col("confidence")).alias("votes")
    joined = join_lookup(
        repeat_rows(buckets.join_to(purchases), "part"),
        salted_rules,
        ["stock_code", "part"],
    )
    return joined.select("customer_id", F.col("suggested").alias("stock_code"), votes)


def _recommend_popular(purchases: DataFrame, count: int) -> DataFrame:
    """Return the ``k + count`` most popular products for each customer who bought k products.

    This is enough to leave ``count`` candidates after excluding their purchases.
    """
    ranked = with_position(
        purchases.groupBy("stock_code").count(), [F.desc("count"), "stock_code"]
    )
    rank_lookup = Lookup.of(
        ranked.selectExpr("stock_code", "position AS popularity"), "popularity"
    )
    max_rank = F.least(F.count("*") + count, F.lit(rank_lookup.row_count)).alias(
        "popularity"
    )
    return rank_lookup.join_to(
        repeat_rows(purchases.groupBy("customer_id").agg(max_rank), "popularity")
    )
