"""Standardize stock code and country spellings in the fact table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import distinct_days, union_batches
from tillbook.operators.masters import canonical_spellings
from tillbook.operators.skew import Lookup, join_lookups, join_lookup
from tillbook.session import run_concurrently
from tillbook.sources.warehouse import Warehouse
from tillbook.storage import checkpoint


def conform_to_masters(
    warehouse: Warehouse, products_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    """Replace case and spacing variants with canonical values so the marts group them together.

    Only date partitions containing a variant are rewritten. Returns each original spelling with its
    canonical value, its previous row count, and the canonical value's row count after the rewrite.
    """
    fact_table = warehouse.fact_table()
    fact_table.recover()
    masters = {"stock_code": products_df, "country": countries_df}

    def resolve_spellings(column: str) -> DataFrame:
        return checkpoint(
            canonical_spellings(fact_table.read(), masters[column], column)
        )

    spelling_dfs = run_concurrently(
        warehouse.spark, *(partial(resolve_spellings, column) for column in masters)
    )
    spellings = dict(zip(masters, spelling_dfs))
    lookups = [_build_variant_lookup(df, column) for column, df in spellings.items()]
    canonical_cols = {column: F.col(f"standard_{column}") for column in masters}
    has_variant = F.coalesce(*canonical_cols.values()).isNotNull()
    variant_rows_df = join_lookups(fact_table.read(), lookups, "left").where(
        has_variant
    )
    if days := distinct_days(variant_rows_df, "invoice_date"):
        conformed_cols = {
            column: F.coalesce(canonical, column)
            for column, canonical in canonical_cols.items()
        }
        fact_table.rewrite(
            join_lookups(fact_table.read(days), lookups, "left").withColumns(
                conformed_cols
            ),
            days,
        )
    return union_batches(
        *(
            _build_conformance_report(df, fact_table.read(), name)
            for name, df in spellings.items()
        )
    )


def _build_variant_lookup(spellings_df: DataFrame, column: str) -> Lookup:
    variants_df = spellings_df.where("spelling <> standard_value").select(
        "spelling", "standard_value"
    )
    return Lookup.of(variants_df.toDF(column, f"standard_{column}"), column)


def _build_conformance_report(
    spellings_df: DataFrame, conformed_df: DataFrame, column: str
) -> DataFrame:
    counts_df = (
        conformed_df.groupBy(column).count().toDF("standard_value", "standard_rows")
    )
    return join_lookup(spellings_df, counts_df, ["standard_value"]).select(
        F.lit(column).alias("column_name"), *spellings_df.columns, "standard_rows"
    )
