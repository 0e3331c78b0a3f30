"""Populate and publish landing zones, and maintain their master lists."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import Period, utc_day
from tillbook.jobs.arguments import require_arguments
from tillbook.operators.cleaning import drop_undated
from tillbook.operators.frames import union_batches
from tillbook.operators.masters import country_master, merge_master, product_master
from tillbook.schema import RAW_FIELDS
from tillbook.session import run_concurrently
from tillbook.sources.daily_csv import write_daily_csv
from tillbook.sources.landing import (
    Landing,
    Source,
    classify_files,
    classify_parts,
    landed_files,
)
from tillbook.sources.master_csv import (
    MASTER_COLUMNS,
    read_master_csv,
    write_master_csv,
)
from tillbook.sources.stores import copy_files
from tillbook.sources.workbooks import read_workbooks
from tillbook.storage import checkpoint, checkpoint_with_metrics, spilled

logger = logging.getLogger(__name__)

RAW_ZONE_PREFIX = "raw/"


def split_workbooks(
    spark: SparkSession, source: str, target: str, period: Period
) -> DataFrame:
    """Convert workbooks to daily CSV files and master lists, and return a one-row summary."""
    require_arguments(source=source, target=target, period=period)
    workbooks = read_workbooks(spark, source)
    broken_count = (
        F.lit(workbooks.broken_count).cast("bigint").alias("broken_workbooks")
    )
    return prepare_landing(workbooks.lines, target, period).select(broken_count, "*")


def prepare_landing(lines_df: DataFrame, target: str, period: Period) -> DataFrame:
    """Write the period's uncleaned rows by day, plus both master lists, and return a summary.

    The input is read and parsed once. Days with no input rows keep their existing files.
    """
    require_arguments(target=target, period=period)
    spark = lines_df.sparkSession
    observation = Observation()
    observed_df = _flag_in_period(lines_df, period).observe(
        observation, *_period_totals()
    )

    def write_master(master_df: DataFrame, name: str, count_expr: Column) -> int:
        checkpointed_df, master_metrics = checkpoint_with_metrics(
            master_df, size=count_expr
        )
        write_master_csv(checkpointed_df, target, name)
        return master_metrics["size"]

    with spilled(
        observed_df.where("in_period").select(*RAW_FIELDS, "instant")
    ) as period_df:
        _, pair_count, country_count = run_concurrently(
            spark,
            lambda: write_daily_csv(period_df, target, time_column="instant"),
            lambda: write_master(product_master(period_df), "products", F.count("*")),
            lambda: write_master(
                country_master(period_df), "countries", F.count("country")
            ),
        )
    metrics = {
        **observation.get,
        "product_pairs": pair_count,
        "country_count": country_count,
    }
    metric_cols = {
        n: F.lit(v).cast("date" if n.endswith("date") else "long")
        for n, v in metrics.items()
    }
    return spark.range(1, numPartitions=1).withColumns(metric_cols).drop("id")


def summarize_split(lines_df: DataFrame, period: Period) -> DataFrame:
    """Summarize dated rows and the period's rows, days, product pairs and countries in one row."""
    in_period = F.col("in_period")
    product_pair = F.when(in_period, F.struct("stock_code", "description"))
    return _flag_in_period(lines_df, period).agg(
        *_period_totals(),
        F.count_distinct(product_pair).alias("product_pairs"),
        F.count_distinct(F.when(in_period, F.col("country"))).alias("country_count"),
    )


def publish_landing_zone(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Copy the daily and master files byte for byte to ``raw/`` under ``target``.

    Returns the manifest, which is also written to ``manifest/``. A shop's missing master file does
    not block publishing. It is marked as missing and recorded in the error report in ``errors/``.
    """
    require_arguments(source=source, target=target)
    files = landed_files(spark, source)
    raw_zone_path = f"{target}/{RAW_ZONE_PREFIX}"
    copy_plan_df = files.rows.withColumn("copy_path", F.col("file_path"))
    if has_part_files := Landing.of(source).resolved_layout(spark) == "days":
        copy_plan_df = copy_plan_df.withColumn("copy_path", _numbered_part_path())
    copied_df = checkpoint(
        copy_files(files.spread(copy_plan_df, "file_path"), raw_zone_path, files.root)
    )
    if has_part_files:
        _truncate_stale_parts(copied_df, raw_zone_path)
    is_missing = F.isnull("size_bytes")
    manifest_df, missing_metrics = checkpoint_with_metrics(
        _build_manifest(
            (classify_parts if has_part_files else classify_files)(copied_df)
        ).select(
            F.concat(F.lit(RAW_ZONE_PREFIX), "file_path").alias("target_path"),
            "shop",
            "kind",
            "file_date",
            F.when(is_missing, "missing").otherwise("copied").alias("status"),
            "size_bytes",
        ),
        count=F.count_if(is_missing),
        example=F.min(F.when(is_missing, F.col("target_path"))),
    )
    errors_df = manifest_df.where(is_missing).selectExpr(
        "target_path", "'master is missing' AS error"
    )
    run_concurrently(
        spark,
        lambda: manifest_df.write.parquet(f"{target}/manifest", mode="overwrite"),
        lambda: errors_df.write.json(f"{target}/errors", mode="overwrite"),
    )
    if missing_metrics["count"]:
        logger.error(
            "%(count)d masters are missing, among them %(example)s", missing_metrics
        )
    return manifest_df


def build_landing_manifest(
    spark: SparkSession, source: Source, require_masters: bool = False
) -> DataFrame:
    """List the daily and master files with their sizes. A missing master file has a null size.

    With ``require_masters``, a missing master file raises ``FileNotFoundError`` instead.
    """
    manifest_df = _build_manifest(landed_files(spark, source).rows)
    if require_masters and (
        missing_master := manifest_df.where(F.isnull("size_bytes")).first()
    ):
        raise FileNotFoundError(f"the master {missing_master.file_path} has not landed")
    return manifest_df


def merge_master_lists(
    lines_df: DataFrame, products_df: DataFrame, countries_df: DataFrame, target: str
) -> DataFrame:
    """Merge the input's products and countries into the master lists and write both to ``target``.

    Returns every written entry with its line count and status (added, seen or unseen).
    The existing master lists may be read from the same files that are overwritten.
    """
    require_arguments(target=target)
    spark = lines_df.sparkSession

    def merge_and_write(existing_df: DataFrame, name: str, label: str) -> DataFrame:
        columns = MASTER_COLUMNS[name]
        merged_df = checkpoint(merge_master(existing_df.select(*columns), lines_df))
        write_master_csv(merged_df, target, name)
        written_df = read_master_csv(spark, target, name)
        entries_df = merged_df.join(
            written_df,
            [merged_df[c].eqNullSafe(written_df[c]) for c in columns],
            "semi",
        )
        return entries_df.withColumnRenamed(columns[0], "entry").withColumn(
            "master", F.lit(label)
        )

    master_dfs = run_concurrently(
        spark,
        lambda: merge_and_write(products_df, "products", "product"),
        lambda: merge_and_write(countries_df, "countries", "country"),
    )
    return union_batches(*master_dfs).select(
        "master", "entry", "description", "line_count", "status"
    )


def _flag_in_period(lines_df: DataFrame, period: Period) -> DataFrame:
    """Drop undated rows and add ``instant`` and ``in_period``, leaving the raw text unchanged."""
    dated_df = drop_undated(
        lines_df.withColumn("instant", F.col("invoice_ts")), "instant"
    )
    return dated_df.withColumn("in_period", period.holds(F.col("instant")))


def _period_totals() -> list[Column]:
    """Return aggregates over ``_flag_in_period``. The collected set is bounded by calendar days."""
    day = F.when(F.col("in_period"), utc_day("instant"))
    return [
        F.count("*").alias("dated_rows"),
        F.count(day).alias("period_rows"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.size(F.collect_set(day)).cast("bigint").alias("day_count"),
    ]


def _folder() -> Column:
    return F.regexp_extract("file_path", "(.*)/", 1)


def _numbered_part_path() -> Column:
    """Number part files so reruns overwrite earlier copies, as Spark's names change every run."""
    part_number = F.row_number().over(
        Window.partitionBy(_folder()).orderBy("file_path")
    )
    return F.format_string("%s/part-%05d.csv", _folder(), part_number)


def _truncate_stale_parts(copied_df: DataFrame, raw_zone_path: str) -> None:
    """Truncate leftover part files when a day or master list has fewer parts than before."""
    published_df = landed_files(
        copied_df.sparkSession, Landing(raw_zone_path, "days")
    ).rows
    stale_df = (
        published_df.join(copied_df, "file_path", "anti")
        .withColumn("folder", _folder())
        .join(copied_df.select(_folder().alias("folder")), "folder", "semi")
    )
    copy_files(
        stale_df.selectExpr("file_path AS copy_path", "X'' AS file_bytes"),
        raw_zone_path,
    ).count()


def _build_manifest(files_df: DataFrame) -> DataFrame:
    missing_kinds = F.array_except(F.lit(list(MASTER_COLUMNS)), F.collect_set("kind"))
    missing_df = (
        files_df.groupBy("shop")
        .agg(missing_kinds.alias("kinds"))
        .select("shop", F.explode("kinds").alias("kind"))
        .withColumn(
            "file_path", F.expr("if(shop = '', kind, shop || '/' || kind || '.csv')")
        )
    )
    columns = ("file_path", "shop", "kind", "file_date", "size_bytes")
    return union_batches(files_df, missing_df).select(*columns)
