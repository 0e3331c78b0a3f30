"""Mine frequent itemsets level by level, extending each set by one product at a time.

MLlib's FP-growth builds each product's whole conditional tree in one task, which a product in a
third of all baskets would overwhelm. Here every step is a count with partial aggregation.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.baskets import Baskets
from tillbook.operators.cooccurrence import slice_after
from tillbook.operators.frames import union_batches, with_columns_once
from tillbook.operators.skew import Lookup, join_lookup
from tillbook.storage import checkpoint, checkpoint_as_table


def frequent_product_sets(
    fact: DataFrame, min_support: float = 0.002, min_invoices: int = 10
) -> DataFrame:
    """Return all itemsets of two or more products that meet both thresholds, with no size limit."""
    baskets = Baskets.of(fact)
    threshold = max(min_invoices, math.ceil(Fraction(str(min_support)) * baskets.count))
    pairs = baskets.pair_counts(threshold).select(
        F.array("code_a").alias("prefix"),
        F.col("code_b").alias("code"),
        F.col("pair_invoices").alias("invoices"),
    )
    levels = [_group_by_prefix(pairs)]
    projections = _initial_projections(baskets, levels[0].rows)
    while levels[-1].row_count:
        projections = checkpoint(_extend_prefixes(projections, levels[-1]))
        counts = (
            projections.select("prefix", F.explode("rest").alias("code"), "invoices")
            .groupBy("prefix", "code")
            .agg(F.sum("invoices").alias("invoices"))
        )
        levels.append(_group_by_prefix(counts.where(F.col("invoices") >= threshold)))

    itemsets = union_batches(*(level.rows for level in levels)).select(
        "prefix", F.inline("endings")
    )
    return itemsets.select(
        F.array_append("prefix", F.col("code")).alias("stock_codes"),
        (F.size("prefix") + 1).cast("bigint").alias("set_size"),
        F.col("invoices").alias("invoice_count"),
        F.try_divide("invoices", F.lit(baskets.count)).alias("support"),
    )


def _group_by_prefix(itemsets: DataFrame) -> Lookup:
    """Group frequent itemsets of one size by sorted ``prefix``, collecting their final codes."""
    extensions = F.sort_array(F.collect_list(F.struct("code", "invoices"))).alias(
        "endings"
    )
    return Lookup.of(
        itemsets.groupBy("prefix").agg(extensions), "prefix", keep=checkpoint_as_table
    )


def _initial_projections(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Project each basket on its single-code prefixes, with the codes that sort later as ``rest``.

    Only codes in frequent pairs are included. Their number is bounded by the mean basket size
    divided by the minimum support, which also bounds the array for even the largest basket.
    """
    codes = pairs.select(
        F.explode(F.concat("prefix", "endings.code")).alias("stock_code")
    )
    basket_codes = (
        join_lookup(baskets.items, codes.distinct(), ["stock_code"], "semi")
        .repartition(baskets.tasks, "basket")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("stock_code")).alias("rest"))
    )
    empty_prefix = F.array().cast("array<string>")
    return _move_item_to_prefix(
        basket_codes.select(
            empty_prefix.alias("prefix"), "rest", F.lit(1).alias("invoices")
        )
    )


def _extend_prefixes(projections: DataFrame, itemsets: Lookup) -> DataFrame:
    """Grow each prefix by its frequent extensions. No other code can form a larger frequent set."""
    extensions = F.array_intersect("endings.code", "rest")
    pruned = with_columns_once(
        itemsets.join_to(projections), {"rest": extensions}
    ).drop("endings")
    grouped = _move_item_to_prefix(pruned).groupBy("prefix", "rest")
    return grouped.agg(F.sum("invoices").alias("invoices"))


def _move_item_to_prefix(projections: DataFrame) -> DataFrame:
    return (
        projections.select("*", F.posexplode("rest").alias("index", "code"))
        .where(F.col("index") + 1 < F.size("rest"))
        .select(
            F.array_append("prefix", F.col("code")).alias("prefix"),
            slice_after("rest", "index").alias("rest"),
            "invoices",
        )
    )
