"""A namespace in Spark's catalog together with the folder that holds its tables."""

import atexit
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.filesystem import FileSystem
from tillbook.functions.sql_text import sql_string
from tillbook.schema import DELIVERED_LINES_SCHEMA, FACT_SCHEMA
from tillbook.sources.partitioned import PartitionedTable
from tillbook.storage import create_scratch_folder

DAILY_SUMMARY_SCHEMA = (
    "country string, total_sales_amount double, total_quantity bigint,"
    " transaction_count bigint, unique_customers bigint, invoice_date date"
)
DAILY_SKETCHES_SCHEMA = "country string, sale_rows bigint, customers binary, invoices binary, invoice_date date"


@dataclass(frozen=True)
class Warehouse:
    """Opens tables by name, creating them if they do not exist.

    Each table is stored in a subfolder named after it, so a session without a persistent metastore
    can still find tables created by earlier sessions.
    """

    spark: SparkSession
    folder: str
    namespace: str

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, namespace: str = "retail"
    ) -> "Warehouse":
        """Open the warehouse at ``folder``, creating the namespace if it does not exist."""
        if not folder:
            raise ValueError("a warehouse folder is required")
        if not namespace or not re.fullmatch(r"\w+", namespace):
            raise ValueError(f"a namespace is one word, not {namespace!r}")
        folder = FileSystem(spark, folder).qualified(folder)
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {sql_string(folder)}"
        )
        return cls(spark, folder, namespace)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse for trial runs, dropped when the application ends."""
        warehouse = cls.open(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"trial_{uuid.uuid4().hex}",
        )
        atexit.register(_drop_trial_namespace, spark, warehouse.namespace)
        return warehouse

    def table(self, name: str, schema: str, partition_column: str) -> PartitionedTable:
        """Open or create a partitioned table."""
        qualified_name = f"{self.namespace}.{name}"
        location = f"{self.folder}/{name}"
        return PartitionedTable(
            self.spark, qualified_name, schema, partition_column, location
        )

    def fact_table(self, name: str = "transactions") -> PartitionedTable:
        """Open the fact table of cleaned invoice lines, partitioned by UTC date."""
        return self.table(name, f"{FACT_SCHEMA}, invoice_date date", "invoice_date")

    def quarantine_table(self, name: str = "quarantine") -> PartitionedTable:
        """Open the table of rejected raw lines and their ``reason``, partitioned by file date."""
        return self.table(name, f"{DELIVERED_LINES_SCHEMA}, reason string", "file_date")

    def daily_summary_table(self, name: str = "daily_summary") -> PartitionedTable:
        """Open the materialized day-by-country mart."""
        return self.table(name, DAILY_SUMMARY_SCHEMA, "invoice_date")

    def daily_sketches_table(self, name: str = "daily_sketches") -> PartitionedTable:
        """Open the table of mergeable customer and invoice sketches per day and country."""
        return self.table(name, DAILY_SKETCHES_SCHEMA, "invoice_date")

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Save derived rows as an unpartitioned table, overwriting any existing data."""
        table = f"{self.namespace}.{name}"
        rows.write.saveAsTable(
            table, "parquet", "overwrite", path=f"{self.folder}/{name}"
        )
        return self.spark.table(table)

    def attach(self, name: str, schema: str, path: str) -> str:
        """Register the Parquet data at ``path`` as an external table, without copying it."""
        table = f"{self.namespace}.{name}"
        location = sql_string(FileSystem(self.spark, path).qualified(path))
        self.spark.sql(
            f"CREATE TABLE {table} ({schema}) USING parquet LOCATION {location}"
        )
        return table


def _drop_trial_namespace(spark: SparkSession, namespace: str) -> None:
    """Drop a temporary namespace from a persistent metastore if the session is still active."""
    is_running = spark.sparkContext._jsc is not None
    if is_running and spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")
