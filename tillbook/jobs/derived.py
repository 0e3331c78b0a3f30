"""Materialize tables derived from the fact table and refresh them incrementally by day."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from tillbook.operators.marts import daily_summary
from tillbook.operators.products import product_dimension
from tillbook.operators.sketches import daily_sketches
from tillbook.operators.validation import loadable_rows
from tillbook.sources.warehouse import Warehouse


def write_daily_summary(
    warehouse: Warehouse, days: Iterable[date] | None = None
) -> None:
    """Recompute the materialized day-by-country mart for the given days (all by default)."""
    fact_table = warehouse.fact_table()
    mart_table = warehouse.daily_summary_table()
    fact_table.recover()
    stale_days = mart_table.partitions() if days is None else list(days)
    mart_table.overwrite(
        daily_summary(fact_table.read(None if days is None else stale_days)), stale_days
    )


def read_daily_summary(warehouse: Warehouse, name: str = "daily_summary") -> DataFrame:
    """Read a materialized mart with the same column order as the view."""
    summary_df = warehouse.daily_summary_table(name).read()
    return summary_df.select("invoice_date", *summary_df.drop("invoice_date").columns)


def refresh_daily_summary(
    warehouse: Warehouse, batch_df: DataFrame, change_id: str | None = None
) -> list[date]:
    """Append a batch's loadable rows, rewrite the affected mart partitions and return their dates.

    Distinct counts cannot be updated from the new rows alone, so each affected day is recomputed
    from its fact partition. Pass a ``change_id`` to make the append idempotent across retries.
    """
    affected_days = (
        warehouse.fact_table().append(loadable_rows(batch_df), change_id).partitions
    )
    write_daily_summary(warehouse, affected_days)
    return affected_days


def write_daily_sketches(warehouse: Warehouse, fact_df: DataFrame) -> DataFrame:
    """Overwrite the sketches for the days in ``fact_df`` and return the full sketch table."""
    table = warehouse.daily_sketches_table()
    table.overwrite(daily_sketches(fact_df))
    return table.read()


def write_product_dimension(
    warehouse: Warehouse, fact_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Overwrite ``product_dimension`` with one row per stock code sold or listed in the master."""
    return warehouse.replace(
        "product_dimension", product_dimension(fact_df, products_df)
    )
