"""Load daily files from the landing zone into the date-partitioned fact table.

Loading is all-or-nothing per file: if any cleaned row violates the fact schema, that file is
rejected and the others still load. Each row is partitioned by the date of its own timestamp.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_day
from tillbook.functions.requests import parse_json_members, get_last_member
from tillbook.functions.sql_text import is_in_values
from tillbook.jobs.arguments import as_date, require_arguments
from tillbook.operators.cleaning import recover_timestamps
from tillbook.operators.frames import distinct_days, with_columns_once
from tillbook.operators.skew import join_lookup, repeat_rows
from tillbook.operators.validation import (
    VIOLATIONS,
    as_fact_rows,
    enforce_fact_schema,
    summarize_file_validation,
    validate_lines,
)
from tillbook.sources.landing import (
    Landing,
    LandingZone,
    Source,
    daily_path,
    open_landing,
)
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.warehouse import Warehouse
from tillbook.storage import checkpoint, checkpoint_with_metrics, spilled

logger = logging.getLogger(__name__)

# One row per file. ``other_day_rows`` counts cleaned rows whose date differs from the file date,
# and ``undated_rows`` counts rows without a parseable timestamp.
LOAD_REPORT_SCHEMA = (
    "file_path string, file_date date, status string, rows_before bigint, rows_loaded bigint,"
    " amount_loaded double, other_day_rows bigint, undated_rows bigint, "
    + ", ".join(f"{violation} bigint" for violation in VIOLATIONS)
)


class LoadResult(NamedTuple):
    """The per-file load ``report`` and the fact ``rows`` from the accepted files."""

    report: DataFrame
    rows: DataFrame


class RecoveryResult(NamedTuple):
    """The load ``report`` and, in ``days``, the ``recovered_rows`` count for each loaded date."""

    report: DataFrame
    days: DataFrame


@contextmanager
def validated(
    zone: LandingZone, date_formats: Sequence[str] = ()
) -> Iterator[LoadResult]:
    """Read and validate a zone's files. Only the report remains usable after the context exits.

    Files are read once, so the rows written are exactly those that were validated. Rows retain
    ``file_path`` and have a ``recovered`` flag for timestamps recovered using ``date_formats``.
    """
    is_kept = F.col("kept")
    is_accepted = F.coalesce("accepted", F.lit(True))
    raw_df = zone.lines().withColumn("recovered", F.lit(False))
    if date_formats:
        raw_df = recover_timestamps(raw_df, date_formats)
    with spilled(validate_lines(raw_df).drop("reason")) as lines_df:
        file_validation_df = summarize_file_validation(
            lines_df,
            "file_path",
            F.count("*").alias("rows_before"),
            F.sum(F.when(is_kept, F.col("sales_amount"))).alias("amount"),
            F.count_if(is_kept & (utc_day() != F.col("file_date"))).alias(
                "other_day_rows"
            ),
            F.count_if(F.isnull("invoice_ts")).alias("undated_rows"),
        )
        files_df = (
            zone.daily_files()
            .join(file_validation_df, "file_path", "left")
            .select(
                "file_path",
                "file_date",
                F.when(is_accepted, "loaded").otherwise("rejected").alias("status"),
                "rows_before",
                F.when(is_accepted, F.col("cleaned_rows")).alias("rows_loaded"),
                F.when(is_accepted, F.col("amount")).alias("amount_loaded"),
                "other_day_rows",
                "undated_rows",
                *VIOLATIONS,
            )
        )
        is_rejected = F.col("status") == "rejected"
        report_df, rejected_metrics = checkpoint_with_metrics(
            files_df.fillna(0),
            count=F.count_if(is_rejected),
            example=F.min(F.when(is_rejected, F.col("file_path"))),
        )
        valid_df = lines_df.where(is_kept)
        if rejected_metrics["count"]:
            logger.warning(
                "%(count)d files are rejected, among them %(example)s", rejected_metrics
            )
            rejected_files_df = report_df.where(is_rejected).select("file_path")
            valid_df = join_lookup(valid_df, rejected_files_df, ["file_path"], "anti")
        yield LoadResult(report_df, as_fact_rows(valid_df, "file_path", "recovered"))


def load_files(
    zone: LandingZone,
    fact_table: PartitionedTable,
    change_id: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Append a zone's accepted files and log every file in one commit. Return the load report."""
    with validated(zone, date_formats) as batch:
        fact_table.append(batch.rows, change_id, log=batch.report)
    return batch.report


def read_load_history(warehouse: Warehouse) -> DataFrame:
    """Read the reports of all files submitted for appending since the table was last truncated."""
    return warehouse.fact_table().read_log(LOAD_REPORT_SCHEMA)


def append_fact(warehouse: Warehouse, cleaned_df: DataFrame) -> int:
    """Append cleaned rows and return the row count. Raise if any row violates the fact schema."""
    return warehouse.fact_table().append(enforce_fact_schema(cleaned_df)).row_count


def load_day(warehouse: Warehouse, source: Source, day: date | str) -> DataFrame:
    """Append the files for one date and return the load report.

    Not idempotent: loading a date again duplicates its rows. Use ``replace_day`` to reload it.
    """
    require_arguments(warehouse=warehouse, source=source, day=day)
    zone = open_landing(warehouse.spark, source, as_date(day))
    return load_files(
        zone, warehouse.fact_table(), date_formats=_get_date_formats(source)
    )


def replace_day(warehouse: Warehouse, source: Source, day: date | str) -> DataFrame:
    """Overwrite one date partition with the matching rows from that date's files.

    Rows for other dates are counted in ``other_day_rows`` but not loaded, because a rerun could
    not remove them from their partitions.
    """
    require_arguments(warehouse=warehouse, source=source, day=day)
    day = as_date(day)
    with validated(
        open_landing(warehouse.spark, source, day), _get_date_formats(source)
    ) as batch:
        fact_table = warehouse.fact_table()
        fact_table.recover()
        fact_table.overwrite(batch.rows.where(F.col("invoice_date") == day), [day])
    skipped_rows = F.when(
        F.col("status") == "loaded", F.col("other_day_rows")
    ).otherwise(0)
    if total_skipped := batch.report.agg(F.sum(skipped_rows)).first()[0]:
        logger.warning(
            "left out %d lines of other days in the files of %s", total_skipped, day
        )
    report_df = batch.report.withColumn(
        "rows_loaded", F.col("rows_loaded") - skipped_rows
    )
    return report_df.drop("amount_loaded")


def backfill(
    warehouse: Warehouse,
    source: Source,
    days: Iterable[date | str] | None = None,
    truncate: bool = False,
) -> DataFrame:
    """Load files for the given dates (all by default) in one parallel pass and return the report.

    ``truncate`` replaces the entire table. Existing rows remain until the new ones are written.
    """
    require_arguments(warehouse=warehouse, source=source)
    zone = open_landing(warehouse.spark, source)
    if days is not None:
        zone = zone.where(is_in_values("file_date", map(as_date, days), "date"))
    fact_table = warehouse.fact_table()
    with validated(zone, _get_date_formats(source)) as batch:
        write_rows = fact_table.refill if truncate else fact_table.append
        write_rows(batch.rows, log=batch.report)
    return batch.report


def load_mixed_dates(
    warehouse: Warehouse, source: Source, date_formats: Sequence[str]
) -> RecoveryResult:
    """Append all files using fallback timestamp formats, and report the rows recovered per day."""
    require_arguments(warehouse=warehouse, source=source, date_formats=date_formats)
    with validated(open_landing(warehouse.spark, source), date_formats) as batch:
        warehouse.fact_table().append(batch.rows, log=batch.report)
        recovered_count = F.count_if("recovered").alias("recovered_rows")
        daily_counts_df = checkpoint(
            batch.rows.groupBy("invoice_date").agg(recovered_count)
        )
    return RecoveryResult(batch.report, daily_counts_df)


def full_reload(warehouse: Warehouse, source: Source) -> DataFrame:
    """Rebuild the fact table from all landed files. This operation is idempotent."""
    return backfill(warehouse, source, truncate=True)


def resume_backfill(warehouse: Warehouse, source: Source) -> DataFrame:
    """Load the landed dates missing from the fact table and return one row per landed date.

    A file may contain no rows for its own date, so that date still appears missing after loading.
    The load history prevents a restart from loading such a file again.
    """
    require_arguments(warehouse=warehouse, source=source)
    zone = open_landing(warehouse.spark, source)
    fact_table = warehouse.fact_table()
    fact_table.recover()
    is_date_loaded = is_in_values(
        "file_date", distinct_days(fact_table.read(), "invoice_date"), "date"
    )
    loaded_files_df = (
        fact_table.read_log(LOAD_REPORT_SCHEMA)
        .where("status = 'loaded'")
        .where(~is_date_loaded)
    )
    pending_zone = zone.where(~is_date_loaded).without(loaded_files_df)
    report_df = load_files(
        pending_zone, fact_table, date_formats=_get_date_formats(source)
    )
    return (
        zone.daily_files()
        .join(report_df.drop("file_date"), "file_path", "left")
        .groupBy("file_date")
        .agg(
            F.when(is_date_loaded, "skipped").otherwise("loaded").alias("status"),
            F.count("*").alias("file_count"),
            F.count_if(F.col("status") == "rejected").alias("rejected_files"),
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_loaded").alias("rows_loaded"),
        )
        .fillna(0)
    )


def serve_load_requests(
    warehouse: Warehouse,
    source: Source,
    requests_df: DataFrame,
    change_id: str | None = None,
) -> DataFrame:
    """Run the valid load requests, each for one shop's daily file, and return all request statuses.

    Each file is read once but appended once per request. Pass a ``change_id`` so that a rerun
    returns the responses again without loading anything twice.
    """
    require_arguments(warehouse=warehouse, source=source)
    validated_requests_df = checkpoint(validate_requests(requests_df))
    request_counts_df = (
        validated_requests_df.where(F.isnull("refusal"))
        .groupBy("file_path")
        .agg(F.count("*").alias("calls"))
    )
    zone = open_landing(warehouse.spark, source).only(request_counts_df)
    with validated(zone, _get_date_formats(source)) as batch:
        repeated_df = repeat_rows(
            join_lookup(batch.rows, request_counts_df, ["file_path"]), "calls"
        )
        warehouse.fact_table().append(repeated_df, change_id, log=batch.report)
    results_df = batch.report.select(
        "file_path", "status", "rows_before", "rows_loaded"
    )
    return join_lookup(validated_requests_df, results_df, ["file_path"], "left").select(
        "request_id",
        F.coalesce("refusal", "status", F.lit("not_found")).alias("status"),
        "rows_before",
        "rows_loaded",
    )


def validate_requests(requests_df: DataFrame, *keep: str) -> DataFrame:
    """Return each request's rejection reason (``refusal``) or, if valid, its ``file_path``.

    The path is only compared with landed file paths, so globs and ``../`` match nothing.
    """
    date_member = F.col("asked")
    parsed_df = with_columns_once(
        requests_df,
        {"asked": get_last_member(parse_json_members(F.col("request_body")), "date")},
    )
    rejection_reason = F.when(date_member.isNull(), "bad_request").when(
        F.coalesce("shop", F.lit("")) == "", "not_configured"
    )
    path = F.when(
        rejection_reason.isNull(), daily_path(F.col("shop"), date_member["value"])
    )
    return parsed_df.select(
        "request_id", *keep, rejection_reason.alias("refusal"), path.alias("file_path")
    )


def _get_date_formats(source: Source) -> Sequence[str]:
    return Landing.of(source).date_formats
