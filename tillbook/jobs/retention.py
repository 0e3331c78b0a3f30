"""Erase the ids of lapsed customers while retaining all sales records."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import csv_text
from tillbook.functions.values import read_customer
from tillbook.jobs.arguments import as_date, require_arguments
from tillbook.operators.frames import distinct_days, union_batches, with_columns_once
from tillbook.operators.skew import Lookup
from tillbook.session import run_concurrently
from tillbook.sources import shop_csv
from tillbook.sources.files import Files, is_archive
from tillbook.sources.landing import Landing, Source, landed_files, open_landing
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.stores import write_files
from tillbook.sources.warehouse import Warehouse
from tillbook.storage import checkpoint, spilled


def erase_lapsed_customers(
    warehouse: Warehouse, source: Source, cutoff: date | str
) -> DataFrame:
    """Erase from both data stores the ids of customers absent from both on or after ``cutoff``.

    The data stores are the fact table and a folder of daily shop files. Only affected partitions
    and files are rewritten, and only those id fields change within a file. Each is replaced
    atomically, so the job is safe to rerun after a failure. Returns counts per store and day, read
    back after the erasure.
    """
    require_arguments(warehouse=warehouse, source=source, cutoff=cutoff)
    spark = warehouse.spark
    landing = Landing.of(source)
    if is_archive(landing.path) or landing.resolved_layout(spark) == "days":
        raise ValueError(
            f"{landing.path} is no folder of shops' files, which alone can be edited"
        )
    fact = warehouse.fact_table()
    fact.recover()
    counts_before = checkpoint(_count_customer_rows(fact, landing))
    last_seen = (
        counts_before.groupBy("customer")
        .agg(F.max("record_date").alias("last_date"))
        .dropna()
    )
    lapsed_df = last_seen.where(F.col("last_date") < as_date(cutoff))
    lapsed = Lookup.of(
        lapsed_df.select("customer", F.lit(True).alias("is_lapsed")), "customer"
    )
    affected = lapsed.join_to(counts_before, "semi")
    run_concurrently(
        spark,
        lambda: _erase_in_table(fact, affected.where("store = 'fact'"), lapsed),
        lambda: _erase_in_files(landed_files(spark, landing), affected, lapsed),
    )
    erased_counts = affected.selectExpr("store", "record_date", "rows AS erased")
    return checkpoint(
        union_batches(_count_customer_rows(fact, landing), erased_counts)
        .groupBy("store", "record_date")
        .agg(
            F.zeroifnull(F.sum("erased")).alias("erased_rows"),
            F.sum("rows").alias("row_count"),
            F.sum("guest_rows").alias("guest_rows"),
            F.count_distinct("customer").alias("customers_left"),
        )
    )


def _count_customer_rows(fact: PartitionedTable, landing: Landing) -> DataFrame:
    """Count the rows of each ``customer`` per ``store``, ``record_date`` and ``file_path``."""
    lines = (
        open_landing(fact.spark, landing)
        .lines()
        .withColumnRenamed("file_date", "record_date")
    )
    combined = union_batches(
        fact.read().selectExpr(
            "'fact' AS store", "invoice_date AS record_date", "customer_id"
        ),
        lines.selectExpr(
            "'landing' AS store", "record_date", "customer_id", "file_path"
        ),
    )
    customer = read_customer("customer_id").alias("customer")
    return combined.groupBy("store", "record_date", "file_path", customer).agg(
        F.count("*").alias("rows"),
        F.count_if(F.isnull("customer_id")).alias("guest_rows"),
    )


def _flag_lapsed(df: DataFrame, lapsed: Lookup) -> DataFrame:
    with_customer = with_columns_once(df, {"customer": read_customer("customer_id")})
    return lapsed.join_to(with_customer, "left")


def _erase_in_table(
    fact: PartitionedTable, affected: DataFrame, lapsed: Lookup
) -> None:
    if days := distinct_days(affected, "record_date"):
        retained_id = F.when(F.isnull("is_lapsed"), F.col("customer_id"))
        fact.rewrite(
            _flag_lapsed(fact.read(days), lapsed).withColumn(
                "customer_id", retained_id
            ),
            days,
        )


def _erase_in_files(files: Files, affected: DataFrame, lapsed: Lookup) -> None:
    paths = Lookup.of(affected.select("file_path").dropna().distinct(), "file_path")
    chunks = shop_csv.read_chunks(
        replace(files, rows=paths.join_to(files.rows, "semi"))
    )
    field_index = shop_csv.field_indices(["customer_id"])[0]
    parts = csv_text.extract_record_separators("text").alias("gap"), csv_text.records(
        "text"
    ).alias("record")
    records = (
        with_columns_once(chunks, {"place": field_index})
        .select("file_path", "offset", "place", F.posexplode(F.arrays_zip(*parts)))
        .select("file_path", "offset", "place", "pos", "col.*")
        .transform(with_columns_once, {"fields": csv_text.split_fields("record")})
        .withColumn(
            "field", F.expr("if(offset > 0 OR pos > 0, get(fields, place), NULL)")
        )
        .withColumn("customer_id", csv_text.unquote_field("field"))
    )
    # Quote the empty value so that a single-field record does not become a blank line.
    redacted_record = F.expr(
        """array_join(transform(fields, (f, i) -> if(i = place, '""', f)), ',')"""
    )
    record = F.when(F.col("is_lapsed"), redacted_record).otherwise(F.col("record"))
    fragments = _flag_lapsed(records, lapsed).withColumn(
        "piece", F.concat_ws("", "gap", record)
    )
    # Materialize first so that a retried task does not read a file that was already replaced.
    with spilled(
        fragments.select("file_path", "offset", "pos", "piece")
    ) as materialized:
        write_files(materialized, files.root, "offset", "pos").count()
