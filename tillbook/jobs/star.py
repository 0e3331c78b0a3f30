"""Build a star schema from the flat fact table, with surrogate keys that are stable across loads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import union_batches
from tillbook.operators.running import with_position
from tillbook.operators.skew import Lookup, join_lookups
from tillbook.schema import FACT_TYPES
from tillbook.session import run_concurrently
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.warehouse import Warehouse
from tillbook.storage import checkpoint

# Maps each dimension to its natural key column in the fact table.
DIMENSION_COLUMNS = {
    "product": "stock_code",
    "country": "country",
    "customer": "customer_id",
    "date": "invoice_date",
}


def dimension_table(warehouse: Warehouse, dimension: str) -> PartitionedTable:
    """Return the table of members and surrogate keys, partitioned by the run that added them."""
    schema = "member string, member_key bigint, run_no int"
    return warehouse.table(f"dim_{dimension}", schema, "run_no")


def sales_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the sales fact table, with a ``<dimension>_key`` per dimension, partitioned by date."""
    key_fields = [f"{dimension}_key bigint" for dimension in DIMENSION_COLUMNS]
    other_fields = [
        f"{c} {dtype}"
        for c, dtype in FACT_TYPES.items()
        if c not in DIMENSION_COLUMNS.values()
    ]
    schema = ", ".join([*key_fields, *other_fields, "invoice_date date"])
    return warehouse.table("sales", schema, "invoice_date")


def build_star_schema(
    warehouse: Warehouse, products: DataFrame, countries: DataFrame
) -> DataFrame:
    """Append new members to the four dimensions and rebuild the sales table.

    Dimensions are append-only, so keys never change. Guests map to a single null customer, and the
    date dimension has no gaps. Returns each member's row count, invoice count and total quantity.
    """
    table = warehouse.fact_table()
    table.recover()
    fact = table.read()
    date_range = F.sequence(F.min("invoice_date"), F.max("invoice_date")).alias("days")
    members = {
        "product": fact.select("stock_code")
        .union(products.select("stock_code"))
        .dropna(),
        "country": fact.select("country").union(countries.select("country")).dropna(),
        "customer": union_batches(
            fact.select("customer_id"), warehouse.spark.range(1).select()
        ),
        "date": fact.agg(date_range).select(F.explode("days")),
    }
    dimension_tasks = [
        partial(_extend_dimension, warehouse, *dimension)
        for dimension in members.items()
    ]
    # Wrap the join keys in structs so that the null customer id of guests also matches.
    join_keys = {
        f"{dimension}_member": F.struct(F.col(column).cast("string").alias("member"))
        for dimension, column in DIMENSION_COLUMNS.items()
    }
    fact_with_keys = join_lookups(
        fact.withColumns(join_keys),
        run_concurrently(warehouse.spark, *dimension_tasks),
        "left",
    )
    validated_keys = {
        f"{name}_key": F.coalesce(f"{name}_key", F.raise_error(f"a sale has no {name}"))
        for name in DIMENSION_COLUMNS
    }
    sales_table(warehouse).refill(fact_with_keys.withColumns(validated_keys))
    return union_batches(
        *(
            _compute_member_totals(warehouse, dimension)
            for dimension in DIMENSION_COLUMNS
        )
    )


def _extend_dimension(
    warehouse: Warehouse, dimension: str, members: DataFrame
) -> Lookup:
    """Append new members with the next surrogate keys, and verify the mapping is one-to-one."""
    table = dimension_table(warehouse, dimension)
    key = F.col("member_key")
    table.recover()
    max_values = (
        table.read()
        .agg(F.zeroifnull(F.max(key)), F.zeroifnull(F.max("run_no")))
        .first()
    )
    candidates = (
        members.toDF("member").select(F.col("member").cast("string")).distinct()
    )
    new_members = with_position(
        checkpoint(candidates.subtract(table.read().select("member"))), ["member"]
    )
    generated_columns = {
        "member_key": max_values[0] + F.col("position"),
        "run_no": F.lit(max_values[1] + 1),
    }
    table.append(new_members.withColumns(generated_columns))

    member = F.struct("member").alias(f"{dimension}_member")
    counts = (
        table.read()
        .agg(F.count("*"), F.count_distinct(key), F.count_distinct(member))
        .first()
    )
    if len(set(counts)) > 1:
        raise ValueError(
            f"the keys and members of {table.name} do not match one to one"
        )
    keys = table.read().select(member, key.alias(f"{dimension}_key"))
    return Lookup.of(keys, f"{dimension}_member")


def _compute_member_totals(warehouse: Warehouse, dimension: str) -> DataFrame:
    sales = sales_table(warehouse).read()
    totals = sales.groupBy(F.col(f"{dimension}_key").alias("member_key")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("invoice_no").alias("invoice_count"),
        F.try_sum("quantity").alias("total_quantity"),
    )
    is_unused = F.isnull("row_count")
    members = dimension_table(warehouse, dimension).read()
    return members.join(totals, "member_key", "left").select(
        F.lit(dimension).alias("dimension"),
        "member",
        "member_key",
        *(
            F.when(is_unused, 0).otherwise(F.col(name)).alias(name)
            for name in totals.columns[1:]
        ),
    )
