"""Infer product categories from descriptions and co-purchases.

A word in a description identifies a category if the products that share it are bought together
more often than expected by chance. That holds for a product range's name or for LAMP, but not for
a colour. Both rates come from word counts per basket, which avoids generating product pairs.

Regular baskets are grouped once and counted locally. Only bulk baskets, which may be too large
for one task, are counted by shuffling their words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.baskets import Baskets
from tillbook.operators.products import product_dimension
from tillbook.operators.skew import Lookup, join_lookups, join_lookup
from tillbook.session import run_concurrently, slice_count
from tillbook.storage import checkpoint

UNCATEGORIZED = "(none)"

_WORD = r"\p{L}[\p{L}\p{M}\p{N}']+"
# Pseudo-count of purchases without co-occurrence, so that one basket cannot create a category.
_PRIOR_PURCHASES = 5


def product_categories(
    fact: DataFrame, products: DataFrame, min_cohesion: float = 0.25
) -> DataFrame:
    """Return one row per sold or listed stock code, with a broad and a narrow reporting group.

    Among a product's cohesive words, the one shared by the most products is its ``category`` and
    the one shared by the fewest is its ``product_range``. A product with no cohesive word falls
    back to the category that most often dominates its baskets. ``basis`` records the method used.
    """
    descriptions, baskets = run_concurrently(
        fact.sparkSession,
        lambda: checkpoint(
            product_dimension(fact, products).select("stock_code", "description")
        ),
        lambda: Baskets.of(fact),
    )
    distinct_words = F.array_distinct(
        F.regexp_extract_all(F.upper("description"), F.lit(_WORD), 0)
    )
    product_words = Lookup.of(
        descriptions.select("stock_code", distinct_words.alias("words")), "stock_code"
    )
    words = product_words.rows.select("stock_code", F.explode("words").alias("word"))

    cohesive_words = word_cohesion(baskets, product_words).where(
        F.col("cohesion") >= min_cohesion
    )
    product_counts = words.groupBy("word").agg(F.count("*").alias("products"))
    category_lookup = Lookup.of(
        join_lookup(words, cohesive_words.join(product_counts, "word"), ["word"])
        .groupBy("stock_code")
        .agg(
            _min_by("word", -F.col("products")).alias("category"),
            _min_by("word", F.col("products")).alias("product_range"),
        ),
        "stock_code",
    )
    basis = F.when(F.isnotnull("category"), "description").when(
        F.isnotnull("voted"), "baskets"
    )
    return (
        category_lookup.join_to(descriptions, "left")
        .join(
            _infer_categories_from_baskets(baskets, category_lookup),
            "stock_code",
            "left",
        )
        .select(
            "stock_code",
            "description",
            F.coalesce("category", "voted", F.lit(UNCATEGORIZED)).alias("category"),
            "product_range",
            basis.otherwise("none").alias("basis"),
        )
    )


def word_cohesion(baskets: Baskets, product_words: Lookup) -> DataFrame:
    """Score how often products sharing a ``word`` co-occur: 0 at chance level, 1 if always.

    ``product_words`` holds the distinct ``words`` of each ``stock_code``.
    """
    counts_by_size = checkpoint(
        _count_word_purchases(baskets, product_words)
        .groupBy("word", "size")
        .agg(F.sum("count").alias("purchases"), F.count_if("is_alone").alias("alone"))
    )
    total_purchases = baskets.sizes.agg(F.sum("size")).scalar()
    word_totals = counts_by_size.groupBy("word").agg(F.sum("purchases").alias("total"))
    shares = word_totals.select(
        "word", (F.col("total") / total_purchases).alias("share")
    )
    expected_alone = F.col("purchases") * (1 - F.col("share")) ** (F.col("size") - 1)
    cohesion = 1 - (F.sum("alone") + _PRIOR_PURCHASES) / (
        F.sum(expected_alone) + _PRIOR_PURCHASES
    )
    return (
        join_lookup(counts_by_size, shares, ["word"])
        .groupBy("word")
        .agg(cohesion.alias("cohesion"))
    )


def _count_word_purchases(baskets: Baskets, product_words: Lookup) -> DataFrame:
    """Return partial purchase counts for each ``word``, with the basket's ``size``.

    ``is_alone`` is true when only one product in the basket has the word.
    """
    sorted_words = F.sort_array(F.flatten(F.collect_list("words"))).alias("words")
    is_alone = "NOT (word <=> get(words, place - 1) OR word <=> get(words, place + 1))"
    non_bulk_counts = (
        _aggregate_non_bulk_baskets(
            baskets, product_words, F.count("*").alias("size"), sorted_words
        )
        .select("size", "words", F.posexplode("words").alias("place", "word"))
        .selectExpr("word", "size", "1L AS count", f"{is_alone} AS is_alone")
    )
    if not baskets.bulk_count:
        return non_bulk_counts
    bulk_sizes = Lookup.of(
        baskets.sizes.where(F.col("size") > baskets.tile_size), "basket"
    )
    return non_bulk_counts.unionByName(
        join_lookups(
            baskets.items.where("bulk_no IS NOT NULL"), [bulk_sizes, product_words]
        )
        .select("basket", "size", F.explode("words").alias("word"))
        .groupBy("basket", "size", "word")
        .count()
        .selectExpr("word", "size", "count", "count = 1 AS is_alone")
    )


def _infer_categories_from_baskets(
    baskets: Baskets, category_lookup: Lookup
) -> DataFrame:
    """Assign each uncategorized product the category that most often dominates its baskets."""
    most_frequent = _min_by("category", -F.col("count"))
    top_category = F.mode("category", deterministic=True).alias("category")
    uncategorized_codes = F.collect_list(
        F.when(F.isnull("category"), F.col("stock_code"))
    ).alias("codes")
    basket_categories = _aggregate_non_bulk_baskets(
        baskets, category_lookup, top_category, uncategorized_codes
    ).where(F.isnotnull("category"))
    votes = basket_categories.select(F.explode("codes").alias("stock_code"), "category")
    if baskets.bulk_count:
        bulk_items = baskets.items.where("bulk_no IS NOT NULL")
        category_counts = (
            category_lookup.join_to(bulk_items).groupBy("basket", "category").count()
        )
        bulk_categories = category_counts.groupBy("basket").agg(
            most_frequent.alias("category")
        )
        bulk_votes = join_lookup(
            category_lookup.join_to(bulk_items, "anti"), bulk_categories, ["basket"]
        )
        votes = votes.union(bulk_votes.select(*votes.columns))
    vote_counts = votes.groupBy("stock_code", "category").count()
    return vote_counts.groupBy("stock_code").agg(most_frequent.alias("voted"))


def _aggregate_non_bulk_baskets(
    baskets: Baskets, products: Lookup, *agg_exprs: Column
) -> DataFrame:
    """Left join the items of non-bulk baskets to ``products`` and aggregate per basket."""
    items = baskets.items.where("basket IS NOT NULL AND bulk_no IS NULL")
    num_partitions = slice_count(items.sparkSession, baskets.item_count)
    partitioned = products.join_to(items, "left").repartition(num_partitions, "basket")
    return partitioned.groupBy("basket").agg(*agg_exprs)


def _min_by(column: str, order: Column) -> Column:
    """Return ``column`` from the row with the smallest ``order``; ties go to the smallest value."""
    return F.min(F.struct(order.alias("order"), column))[column]
