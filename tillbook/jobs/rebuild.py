"""End-to-end pipelines from source workbooks to the raw zone or the published marts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import Period
from tillbook.jobs.arguments import require_arguments
from tillbook.jobs.landing import RAW_ZONE_PREFIX, publish_landing_zone, split_workbooks
from tillbook.jobs.loading import full_reload
from tillbook.jobs.profiling import profile_landing_zone
from tillbook.operators.frames import union_batches
from tillbook.operators.marts import register_marts
from tillbook.session import run_concurrently
from tillbook.sources.landing import Landing, read_landing
from tillbook.sources.master_csv import MASTER_COLUMNS, read_master_csv
from tillbook.sources.warehouse import Warehouse


class RebuildResult(NamedTuple):
    """The landing report (``landed``), daily load status (``days``) and ``marts`` by name."""

    landed: DataFrame
    days: DataFrame
    marts: dict[str, DataFrame]


def rebuild_from_workbooks(
    warehouse: Warehouse, source: str, landing: str, period: Period
) -> RebuildResult:
    """Split the workbooks into the landing zone, fully reload the fact table and publish the marts.

    Every stage overwrites its output, so the job is safe to rerun after a failure at any point.
    """
    require_arguments(
        warehouse=warehouse, source=source, landing=landing, period=period
    )
    landing_report = split_workbooks(warehouse.spark, source, landing, period)
    load_report = full_reload(warehouse, Landing(landing, "days"))
    marts = register_marts(
        warehouse.spark, warehouse.fact_table().name, warehouse.namespace
    )
    return RebuildResult(landing_report, load_report, marts)


def publish_workbooks_to_raw_zone(
    spark: SparkSession, source: str, landing: str, target: str, period: Period
) -> DataFrame:
    """Split the workbooks into the landing zone, then publish its files and profile to ``target``.

    Returns each published day and master table with the record count read back from the raw zone.
    """
    require_arguments(source=source, landing=landing, target=target, period=period)
    split_workbooks(spark, source, landing, period)
    landing_zone = Landing(landing, "days")
    raw_zone_path = f"{target}/{RAW_ZONE_PREFIX}"
    manifest, _ = run_concurrently(
        spark,
        lambda: publish_landing_zone(spark, landing_zone, target),
        lambda: profile_landing_zone(spark, landing_zone, f"{target}/profile"),
    )
    records = [
        read_landing(spark, raw_zone_path).select(
            F.lit("daily").alias("kind"), "file_date"
        )
    ]
    for name in MASTER_COLUMNS:
        records.append(
            read_master_csv(spark, raw_zone_path, name).select(
                F.lit(name).alias("kind")
            )
        )
    return (
        union_batches(manifest, *records)
        .groupBy("kind", "file_date")
        .agg(
            F.count_if(F.isnull("status")).alias("record_count"),
            F.count("size_bytes").alias("file_count"),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )
