"""Scratch copies of the input data, for trial runs of jobs that modify it."""

from pyspark.sql import SparkSession

from tillbook.operators.cleaning import with_invoice_date
from tillbook.sources.landing import landed_files
from tillbook.sources.stores import copy_files
from tillbook.sources.tables import read_table, table_path
from tillbook.sources.warehouse import Warehouse
from tillbook.storage import create_scratch_folder


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with its fact table seeded from ``fact_lines``."""
    warehouse = Warehouse.scratch(spark)
    warehouse.fact_table().append(
        with_invoice_date(read_table(spark, data_dir, "fact_lines"))
    )
    return warehouse


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Copy the shop files in ``landing_files`` to a scratch folder and return its path."""
    files = landed_files(spark, table_path(data_dir, "landing_files"))
    folder = create_scratch_folder(spark, "landing")
    copy_files(
        files.contents().withColumnRenamed("file_path", "copy_path"), folder
    ).count()
    return folder
