"""Profile a landing zone's data and check its deliveries before loading."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs.arguments import require_arguments
from tillbook.operators import profiling, quality
from tillbook.operators.masters import master_staleness
from tillbook.session import run_concurrently
from tillbook.sources.landing import (
    Landing,
    Source,
    landed_files,
    open_landing,
    read_shop_masters,
    with_shop,
)
from tillbook.sources.master_csv import read_master_csv
from tillbook.sources.tables import read_parquet
from tillbook.storage import checkpoint, spilled


def profile_landing_zone(
    spark: SparkSession, source: Source, target: str
) -> dict[str, DataFrame]:
    """Write each profile report as a Parquet table under ``target``, and return them by name.

    The CSV text is parsed once. Three reports then read the columns they need, and the other six
    are derived from a single daily aggregation.
    """
    require_arguments(source=source, target=target)
    zone = open_landing(spark, source)
    file_count = zone.daily_files().agg(F.count("*")).scalar().alias("file_count")

    def write_day_reports(lines: DataFrame) -> dict[str, DataFrame]:
        # Daily aggregates are small enough for one partition, which avoids downstream shuffles.
        day_profile = profiling.DayProfile(
            checkpoint(profiling.DayProfile.of(lines).days).coalesce(1)
        )
        reports = {
            "summary": lambda: day_profile.summary().select(file_count, "*"),
            "missing_values": day_profile.missing_values,
            "anomalies": day_profile.anomalies,
            "lines_per_day": day_profile.lines_per_day,
            "lines_per_weekday": day_profile.lines_per_weekday,
            "lines_per_month": day_profile.lines_per_month,
        }
        return _write_concurrently(spark, reports, target)

    with spilled(zone.lines()) as lines:
        column_reports = {
            "column_types": partial(
                profiling.column_types, lines, file_column="file_path"
            ),
            "numeric_columns": partial(profiling.describe_numeric, lines),
            "text_columns": partial(profiling.describe_categorical, lines),
        }
        day_results, column_results = run_concurrently(
            spark,
            lambda: write_day_reports(lines),
            lambda: _write_concurrently(spark, column_reports, target),
        )
    return day_results | column_results


def check_deliveries(
    spark: SparkSession, source: Source, target: str, first_day: date, last_day: date
) -> dict[str, DataFrame]:
    """Write header drift, missing day, delay and master data staleness reports under ``target``.

    The day-folder layout is treated as a single shop whose name is the empty string.
    """
    require_arguments(
        source=source, target=target, first_day=first_day, last_day=last_day
    )
    files = landed_files(spark, source)
    zone = open_landing(spark, source)
    if Landing.of(source).resolved_layout(spark) == "days":
        products = read_master_csv(spark, files.root, "products").withColumn(
            "shop", F.lit("")
        )
        lines = zone.lines().withColumn("shop", F.lit(""))
    else:
        products = read_shop_masters(files, "products")
        lines = with_shop(zone.lines())
    deliveries = files.rows.where("kind = 'daily'")
    expected_days = quality.trading_days(first_day, last_day)
    reports = {
        "header_drift": partial(quality.header_drift, zone.headers()),
        "gaps": partial(quality.calendar_gaps, deliveries, expected_days),
        "punctuality": partial(quality.delivery_punctuality, deliveries),
        "master_staleness": partial(master_staleness, products, lines),
    }
    return _write_concurrently(spark, reports, target)


def _write_concurrently(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], target: str
) -> dict[str, DataFrame]:
    def write_report(name: str) -> DataFrame:
        report = reports[name]()
        report.write.parquet(f"{target}/{name}", mode="overwrite")
        return read_parquet(spark, f"{target}/{name}", report.schema)

    return dict(
        zip(
            reports,
            run_concurrently(spark, *(partial(write_report, name) for name in reports)),
        )
    )
