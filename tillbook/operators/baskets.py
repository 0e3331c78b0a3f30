"""Build baskets (the distinct products sold on each invoice) and count co-purchases.

No basket is truncated, but enumerating the pairs of a very large one would take quadratic work.
Baskets larger than ``tile_size`` are therefore treated as *bulk* baskets and numbered by descending
size. Each product lists the bulk baskets that contain it, and intersecting two products' lists
gives the number they share. ``count_meetings`` handles the remaining baskets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import positive_sales
from tillbook.operators.cooccurrence import CooccurrenceCounts, count_meetings
from tillbook.operators.frames import union_batches
from tillbook.operators.running import with_position
from tillbook.operators.skew import Lookup, join_lookups, join_lookup
from tillbook.session import task_count
from tillbook.storage import checkpoint, checkpoint_with_metrics

TILE_SIZE = 1_000


@dataclass(frozen=True)
class Baskets:
    """Basket ``items`` (``basket``, ``stock_code``, ``bulk_no``) and per-basket ``sizes``."""

    items: DataFrame
    sizes: DataFrame
    count: int
    item_count: int
    largest_size: int
    bulk_count: int
    tile_size: int
    keeps_repeats: bool = False

    @classmethod
    def of(
        cls, fact: DataFrame, tile_size: int = TILE_SIZE, keep_repeats: bool = False
    ) -> "Baskets":
        """Build and checkpoint baskets from fact rows.

        ``keep_repeats`` avoids a shuffle when only ``count`` and ``pair_counts`` are needed; both
        remain exact. Invoices with up to ``tile_size`` lines then keep one item per line.
        """
        sales = positive_sales(fact).select(
            F.col("invoice_no").alias("basket"), "stock_code"
        )
        items = checkpoint(sales if keep_repeats else sales.distinct())
        sizes, stats = _checkpoint_with_stats(_basket_sizes(items), tile_size)
        if keep_repeats and stats["bulk_count"]:
            items, sizes = _deduplicate_large_baskets(items, sizes, tile_size)
            sizes, stats = _checkpoint_with_stats(sizes, tile_size)
        if stats["bulk_count"]:
            bulk = with_position(
                sizes.where(F.col("size") > tile_size), [F.desc("size"), "basket"]
            )
            bulk_ids = bulk.selectExpr("basket", "position AS bulk_no")
            items = join_lookup(items, bulk_ids, ["basket"], "left")
        else:
            items = items.withColumn("bulk_no", F.lit(None).cast("bigint"))
        return cls(
            items, sizes, tile_size=tile_size, keeps_repeats=keep_repeats, **stats
        )

    @property
    def tasks(self) -> int:
        """The number of tasks to use when processing the items."""
        return task_count(self.items.sparkSession, self.item_count)

    def products(self, min_invoices: int = 1) -> Lookup:
        """Map each ``stock_code`` to its ``product_no``, ``invoices`` count and ``bulk`` baskets.

        Numeric IDs are much cheaper to group by than codes. Products in the same bulk baskets get
        adjacent IDs, so each basket spans few bitmaps. Within such a group the least frequent
        products come first, which leaves best sellers with few higher-ID partners to count.
        """
        bulk_ids = (
            F.collect_list("bulk_no")
            if self.bulk_count
            else F.array().cast("array<bigint>")
        )
        product_stats = self.items.groupBy("stock_code").agg(
            F.count("*").alias("invoices"), F.sort_array(bulk_ids).alias("bulk")
        )
        frequent = product_stats.where(F.col("invoices") >= min_invoices)
        numbered = with_position(frequent, ["bulk", "invoices", "stock_code"])
        return Lookup.of(
            numbered.withColumnRenamed("position", "product_no"), "stock_code"
        )

    def pair_counts(self, min_invoices: int) -> DataFrame:
        """Return the pairs ``code_a < code_b`` that share at least ``min_invoices`` baskets.

        Products in fewer baskets are pruned first. Each remaining product is also excluded from its
        ``min_invoices - 1`` largest bulk baskets: a qualifying pair still co-occurs in its smallest
        shared basket, and the bulk basket lists supply the rest of its count.
        """
        products = self.products(min_invoices)
        is_candidate = f"bulk_no IS NULL OR bulk_no >= get(bulk, {min_invoices - 1})"
        pairs, totals = self._meetings(
            products.join_to(self.items).where(is_candidate), products
        )
        if self.keeps_repeats:
            products = _correct_invoice_counts(products, totals)
        pairs = pairs.where(F.col("weight") + self.bulk_count >= min_invoices)
        first = F.least("a_product", "b_product")
        second = F.greatest("a_product", "b_product")
        product_pairs = _with_products(pairs, products).select(
            first["stock_code"].alias("code_a"),
            second["stock_code"].alias("code_b"),
            (F.col("weight") + _count_shared_bulk_baskets()).alias("pair_invoices"),
            first["invoices"].alias("a_invoices"),
            second["invoices"].alias("b_invoices"),
        )
        return product_pairs.where(F.col("pair_invoices") >= min_invoices)

    def partner_counts(self, products: Lookup) -> DataFrame:
        """Count the distinct co-purchased products per ``product_no``, as ``partner_count``."""
        pairs, _ = self._meetings(
            products.join_to(self.items.where("bulk_no IS NULL")), products
        )
        bulk_partners = products.rows.select("product_no", F.lit(0).alias("partners"))
        if self.bulk_count:
            pairs = _with_products(pairs, products).where(
                _count_shared_bulk_baskets() == 0
            )
            bulk_partners = self._bulk_partners(products.rows)
        pair_partners = pairs.selectExpr(
            "explode(array(a, b)) AS product_no", "1 AS partners"
        )
        by_product = union_batches(pair_partners, bulk_partners).groupBy("product_no")
        return by_product.agg(F.sum("partners").alias("partner_count"))

    def _meetings(self, items: DataFrame, products: Lookup) -> CooccurrenceCounts:
        """Find co-occurring product IDs. ``weight`` counts only their non-bulk baskets."""
        # The collect is bounded: fewer than ``tasks`` products can exceed one task's item share.
        items_per_task = self.item_count / self.tasks
        hot_keys = (
            products.rows.where(F.col("invoices") > items_per_task)
            .select("product_no")
            .collect()
        )
        id_expr = "int(product_no)" if products.row_count < 2**31 else "product_no"
        members = items.selectExpr(
            "basket AS group", "int(bulk_no IS NULL) AS weight", f"{id_expr} AS member"
        )
        tile_size = self.tile_size if self.bulk_count else None
        counts = count_meetings(
            members, self.tasks, tile_size, [row.product_no for row in hot_keys]
        )
        # A salted join hashes its keys, so cast them back to the type of ``product_no``.
        return CooccurrenceCounts(
            counts.pairs.selectExpr("bigint(a) AS a", "bigint(b) AS b", "weight"),
            counts.totals.selectExpr("bigint(member) AS member", "weight"),
        )

    def _bulk_partners(self, products: DataFrame) -> DataFrame:
        """Count each product's partners in bulk baskets, using a bitmap union of those baskets.

        Products with the same baskets share a ``kind``, and the union is computed once per kind.
        """
        bitmaps = (
            products.select("product_no", F.explode("bulk").alias("bulk_no"))
            .groupBy("bulk_no", F.bitmap_bucket_number("product_no").alias("bucket"))
            .agg(
                F.bitmap_construct_agg(F.bitmap_bit_position("product_no")).alias(
                    "bitmap"
                )
            )
        )
        bitmaps = Lookup.of(bitmaps, "bulk_no", "bucket")
        kinds = checkpoint(
            products.groupBy("bulk").agg(F.min("product_no").alias("kind"))
        )
        kind_baskets = kinds.select("kind", F.explode("bulk").alias("bulk_no"))
        # Shuffle and sort the rows while they are narrow, then stream them through the bitmap join.
        bitmap_keys = (
            bitmaps.selecting("bulk_no", "bucket")
            .join_to(kind_baskets)
            .repartition(self.tasks, "kind", "bucket")
            .sortWithinPartitions("kind", "bucket")
        )
        grouped = bitmaps.join_to(bitmap_keys).groupBy("kind", "bucket")
        sizes = grouped.agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("products"))
        kind_partners = sizes.groupBy("kind").agg(
            (F.sum("products") - 1).alias("partners")
        )
        joined = join_lookup(
            products, kinds.join(kind_partners, "kind"), ["bulk"], "left"
        )
        return joined.selectExpr("product_no", "coalesce(partners, 0) AS partners")


def product_pair_affinity(
    fact: DataFrame, min_invoices: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return co-purchased product pairs with their lift and confidence in both directions."""
    baskets = Baskets.of(fact, tile_size, keep_repeats=True)
    pair_invoices = F.col("pair_invoices")
    return baskets.pair_counts(min_invoices).withColumns(
        {
            "confidence_a_to_b": pair_invoices / F.col("a_invoices"),
            "confidence_b_to_a": pair_invoices / F.col("b_invoices"),
            "lift": pair_invoices
            / F.col("a_invoices")
            * baskets.count
            / F.col("b_invoices"),
        }
    )


def _basket_sizes(items: DataFrame) -> DataFrame:
    return items.groupBy("basket").agg(F.count("*").alias("size"))


def _checkpoint_with_stats(
    sizes: DataFrame, tile_size: int
) -> tuple[DataFrame, dict[str, int]]:
    return checkpoint_with_metrics(
        sizes,
        count=F.count("*"),
        item_count=F.zeroifnull(F.sum("size")),
        largest_size=F.zeroifnull(F.max("size")),
        bulk_count=F.count_if(F.col("size") > tile_size),
    )


def _deduplicate_large_baskets(
    items: DataFrame, sizes: DataFrame, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate and recount large baskets, whose duplicates would all land in one task.

    A null invoice number never matches in a join, so that basket is always treated as large.
    """
    is_large = F.isnull("basket") | (F.zeroifnull("size") > tile_size)
    joined = join_lookup(items, sizes.where(is_large), ["basket"], "left")
    large_items = checkpoint(joined.where(is_large).drop("size").distinct())
    small_items = checkpoint(joined.where(~is_large).drop("size"))
    return small_items.union(large_items), sizes.where(~is_large).union(
        _basket_sizes(large_items)
    )


def _correct_invoice_counts(products: Lookup, totals: DataFrame) -> Lookup:
    """Replace ``invoices`` counts inflated by duplicate items with exact counts."""
    products_by_id = products.selecting("product_no", "stock_code", "bulk")
    joined = products_by_id.join_to(totals.withColumnRenamed("member", "product_no"))
    corrected = joined.withColumn("invoices", F.col("weight") + F.size("bulk"))
    return Lookup.of(corrected.select(*products.rows.columns), *products.keys)


def _with_products(pairs: DataFrame, products: Lookup) -> DataFrame:
    """Add ``a_product`` and ``b_product``. Salted joins rescan their input, so checkpoint it."""
    product = F.struct("stock_code", "invoices", "bulk")
    lookups = [
        products.selecting(
            F.col("product_no").alias(side), product.alias(f"{side}_product")
        )
        for side in ("a", "b")
    ]
    return join_lookups(
        pairs if products.fits_broadcast else checkpoint(pairs), lookups
    )


def _count_shared_bulk_baskets() -> Column:
    return F.expr("size(array_intersect(a_product.bulk, b_product.bulk))")
