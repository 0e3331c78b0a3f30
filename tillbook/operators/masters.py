"""Extract and merge product and country master data, and validate rows against it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import with_invoice_date
from tillbook.operators.frames import union_batches
from tillbook.operators.skew import Lookup, join_lookups, join_lookup
from tillbook.session import run_concurrently
from tillbook.storage import checkpoint


def product_master(lines: DataFrame) -> DataFrame:
    """Return distinct stock code and description pairs. Nulls are kept and codes may repeat."""
    return lines.select("stock_code", "description").distinct()


def country_master(lines: DataFrame) -> DataFrame:
    """Return the distinct countries, including null."""
    return lines.select("country").distinct()


def merge_master(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge new entries from ``lines`` into a stored master.

    ``line_count`` is the number of lines that use an entry; ``status`` is added, seen or unseen.
    Unlike a join, grouping a union matches null keys and is not affected by key skew.
    """
    columns = stored.columns
    combined = union_batches(
        stored.withColumn("_stored", F.lit(True)), lines.select(*columns)
    )
    line_count = F.count_if(F.isnull("_stored"))
    status = F.when(F.count("_stored") == 0, "added").when(line_count > 0, "seen")
    return combined.groupBy(*columns).agg(
        line_count.alias("line_count"), status.otherwise("unseen").alias("status")
    )


def master_staleness(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Measure drift between each shop's master and its lines. Both need a ``shop`` column."""
    is_unlisted = F.col("status") == "added"
    return (
        merge_master(stored, lines)
        .groupBy("shop")
        .agg(
            F.count_if(~is_unlisted).alias("listed_entries"),
            F.count_if(F.col("status") == "unseen").alias("unused_entries"),
            F.count_if(is_unlisted).alias("unlisted_entries"),
            F.sum(F.when(is_unlisted, F.col("line_count")).otherwise(0)).alias(
                "unlisted_lines"
            ),
            F.sum("line_count").alias("line_count"),
        )
    )


def canonical_spellings(fact: DataFrame, master: DataFrame, column: str) -> DataFrame:
    """Map each ``spelling`` in a column to its canonical ``standard_value``.

    Spellings that differ only in case or surrounding spaces are equivalent. The canonical value
    is chosen by presence in the master, then highest row count, then code point order. The result
    also has each spelling's row count and whether its canonical value is ``listed`` in the master.
    """
    spelling = F.col(column)
    # This collation lowercases by Unicode rules, regardless of the system locale.
    match_key = F.lower(F.collate(F.trim(spelling), "UNICODE")).cast("binary")
    spellings = merge_master(master.select(column), fact).where(spelling.isNotNull())
    spellings = checkpoint(spellings.withColumn("likeness", match_key))
    is_unlisted = (F.col("status") == "added").alias("unlisted")
    best = F.min(
        F.struct(is_unlisted, -F.col("line_count"), spelling.alias("value"))
    ).alias("best")
    canonical_values = spellings.groupBy("likeness").agg(best)
    return join_lookup(
        spellings.where("line_count > 0"), canonical_values, ["likeness"]
    ).select(
        spelling.alias("spelling"),
        F.col("best.value").alias("standard_value"),
        (~F.col("best.unlisted")).alias("listed"),
        F.col("line_count").alias("rows_before"),
    )


def master_coverage(
    fact: DataFrame, products: DataFrame, countries: DataFrame
) -> DataFrame:
    """Count fact rows per day whose code, description or country is missing from the masters."""
    # Use a struct as the join key because, unlike plain columns, its fields compare null-safely.
    product = F.struct("stock_code", "description")
    lookups = run_concurrently(
        fact.sparkSession,
        lambda: _membership_lookup(products, "stock_code", "code_listed"),
        lambda: _membership_lookup(
            products.withColumn("product", product), "product", "pair_listed"
        ),
        lambda: _membership_lookup(countries, "country", "country_listed"),
    )
    joined = join_lookups(
        with_invoice_date(fact).withColumn("product", product), lookups, "left"
    )
    is_unknown_code = F.isnull("code_listed")
    code_counts = joined.groupBy(
        "invoice_date",
        F.when(is_unknown_code, F.col("stock_code")).alias("unknown_code"),
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_unknown_code).alias("unknown_code_rows"),
        F.count_if(~is_unknown_code & F.isnull("pair_listed")).alias(
            "unknown_description_rows"
        ),
        F.count_if(F.isnull("country_listed")).alias("unknown_country_rows"),
    )
    return code_counts.groupBy("invoice_date").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("unknown_code_rows").alias("unknown_code_rows"),
        F.count("unknown_code").alias("unknown_codes"),
        F.sum("unknown_description_rows").alias("unknown_description_rows"),
        F.sum("unknown_country_rows").alias("unknown_country_rows"),
    )


def _membership_lookup(master: DataFrame, key: str, flag_column: str) -> Lookup:
    return Lookup.of(
        master.select(key).distinct().withColumn(flag_column, F.lit(True)), key
    )
