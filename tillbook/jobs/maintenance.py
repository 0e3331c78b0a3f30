"""Fact table maintenance jobs that rewrite only the affected date partitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import exact_sum
from tillbook.operators.frames import distinct_days, sorted_distinct, union_batches
from tillbook.operators.skew import Lookup, repeat_rows
from tillbook.operators.validation import validate_lines, loadable_rows
from tillbook.schema import FACT_COLUMNS
from tillbook.sources.warehouse import Warehouse
from tillbook.storage import checkpoint, checkpoint_as_table, checkpoint_with_metrics

SMALL_FILE_BYTES = 4 * 1024 * 1024

_VERSION = ("invoice_no", "file_date", "source_file")
# Split each day across tasks by invoice for better compression, unless an invoice has more lines
# than this.
_LONG_INVOICE = 5_000
# Euclid's algorithm needs at most this many steps for 64-bit numbers.
_EUCLID_STEPS = 92


def upsert_invoices(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert incoming invoices into the fact table, keeping only the latest version of each.

    Returns each invoice in the merged table with its totals and whether it was inserted,
    replaced or kept. The upsert is idempotent.
    """
    fact = warehouse.fact_table()
    fact.recover()
    dated_lines = lines.withColumn(
        "_day", F.expr("try_cast(left(string(invoice_ts), 10) AS DATE)")
    )
    versions, input_metrics = checkpoint_with_metrics(
        _get_invoice_versions(dated_lines),
        checkpoint_as_table,
        lines=F.zeroifnull(F.sum("lines")),
    )
    invoices = versions.where("is_newest").select("invoice_no")
    existing = fact.read().select("invoice_no", "invoice_date").distinct()
    outdated, outdated_metrics = checkpoint_with_metrics(
        existing.join(invoices.hint("merge"), "invoice_no", "semi"),
        days=_collect_days_where(),
    )
    # Join full rows only against the invoices to remove, which are often a small subset.
    replaced = Lookup.of(outdated.select("invoice_no").distinct(), "invoice_no")
    superseded = Lookup.of(versions.where("is_superseded").select(*_VERSION), *_VERSION)
    retained = replaced.join_to(fact.read(outdated_metrics["days"]), "anti").hint(
        "rebalance", "invoice_date"
    )
    incoming = _get_incoming_rows(
        dated_lines, superseded, _compute_day_shares(versions), input_metrics["lines"]
    )
    fact.rewrite(
        retained.unionByName(incoming), outdated_metrics["days"], arranged=True
    )

    changes = union_batches(
        invoices.select("invoice_no", F.lit(True).alias("is_delivered")),
        outdated.select("invoice_no", F.lit(True).alias("was_stored")),
    )
    action = (
        F.when(F.count("was_stored") > 0, "replaced")
        .when(F.count("is_delivered") > 0, "inserted")
        .otherwise("kept")
    )
    return (
        union_batches(fact.read(), changes)
        .groupBy("invoice_no")
        .agg(
            action.alias("action"),
            F.count("invoice_date").alias("line_count"),
            F.try_sum("quantity").alias("total_quantity"),
            exact_sum().cast("double").alias("total_amount"),
        )
    )


def repair_double_loads(warehouse: Warehouse) -> DataFrame:
    """Find the days that were loaded more than once and remove the resulting duplicates.

    Loading a day k times multiplies the count of every distinct row by k. The greatest common
    divisor of those counts is therefore the day's ``load_count``, and dividing by it preserves
    genuine source duplicates. Returns each day with its row counts before and after.
    """
    fact = warehouse.fact_table()
    fact.recover()
    # A row hash that occurs once rules out a duplicate load for that day without shuffling full rows.
    hash_counts = fact.read().groupBy("invoice_date", F.xxhash64(*FACT_COLUMNS)).count()
    before, metrics = checkpoint_with_metrics(
        hash_counts.groupBy("invoice_date").agg(
            F.sum("count").alias("rows_before"), F.min("count").alias("fewest")
        ),
        days=_collect_days_where("fewest > 1"),
    )
    row_counts = checkpoint(
        fact.read(metrics["days"]).groupBy("invoice_date", *FACT_COLUMNS).count()
    )
    load_counts = row_counts.groupBy("invoice_date").agg(
        _gcd(F.collect_set("count")).alias("loads")
    )
    duplicated_days = Lookup.of(load_counts.where("loads > 1"), "invoice_date")
    if duplicated_days.row_count:
        corrected_counts = duplicated_days.join_to(row_counts).withColumn(
            "count", F.expr("count DIV loads")
        )
        fact.rewrite(
            repeat_rows(corrected_counts, "count"),
            distinct_days(duplicated_days.rows, "invoice_date"),
        )

    after = (
        fact.read()
        .groupBy("invoice_date")
        .agg(
            F.count("*").alias("rows_after"),
            F.try_sum("quantity").alias("quantity_after"),
        )
    )
    return before.join(after, "invoice_date").select(
        "invoice_date",
        F.expr("rows_before DIV rows_after").alias("load_count"),
        "rows_before",
        "rows_after",
        "quantity_after",
    )


def compact_fact_table(
    warehouse: Warehouse, small_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compact date partitions that have multiple files averaging less than ``small_bytes``.

    Using the mean file size avoids rewriting a large partition for one late-arriving line.
    Returns each day's row count, file counts before and after, and whether it was ``compacted``.
    """
    fact = warehouse.fact_table()
    fact.recover()
    needs_compaction = (F.col("files") > 1) & (F.col("mean_bytes") < small_bytes)
    before, metrics = checkpoint_with_metrics(
        _get_daily_file_stats(fact.read()).select(
            "invoice_date",
            F.col("files").alias("files_before"),
            needs_compaction.alias("compacted"),
        ),
        days=_collect_days_where("compacted"),
    )
    if metrics["days"]:
        fact.rewrite(fact.read(metrics["days"]), metrics["days"])
    return before.join(_get_daily_file_stats(fact.read()), "invoice_date").selectExpr(
        "invoice_date", "row_count", "files_before", "files AS files_after", "compacted"
    )


def _collect_days_where(condition: str = "true") -> Column:
    """Return an aggregate that collects the partition dates of rows matching ``condition``."""
    return F.expr(f"collect_set(if({condition}, string(invoice_date), NULL))")


def _get_invoice_versions(dated_lines: DataFrame) -> DataFrame:
    """Count each invoice's ``lines`` per file and day, and flag its latest version.

    Among the files with a loadable line for the invoice, the latest is flagged ``is_newest`` and
    the rest ``is_superseded``.
    """
    versions = (
        validate_lines(dated_lines.dropna(subset=["invoice_no"]))
        .groupBy(*_VERSION, "_day")
        .agg(
            F.count("*").alias("lines"),
            F.bool_or(F.isnull("reason")).alias("is_loadable"),
        )
    )
    recency_window = Window.partitionBy("invoice_no").orderBy(
        F.desc("is_loadable"), F.desc("file_date"), F.desc("source_file")
    )
    return versions.withColumn("age", F.rank().over(recency_window)).selectExpr(
        *_VERSION,
        "_day",
        "lines",
        "is_loadable AND age = 1 AS is_newest",
        "is_loadable AND age > 1 AS is_superseded",
    )


def _compute_day_shares(versions: DataFrame) -> DataFrame:
    """Compute each target day's ``_share`` of the lines and the cumulative share ``_before`` it.

    There is only one row per calendar day, so the unpartitioned windows stay small.
    """
    current_by_day = versions.where("NOT is_superseded").groupBy("_day")
    daily_stats = current_by_day.agg(
        F.sum("lines").alias("lines"),
        F.bool_or("is_newest").alias("gets_rows"),
        (F.max("lines") > _LONG_INVOICE).alias("_by_line"),
    )
    return daily_stats.where("gets_rows").selectExpr(
        "_day",
        "_by_line",
        "lines / sum(lines) OVER () AS _share",
        "(sum(lines) OVER (ORDER BY _day) - lines) / sum(lines) OVER () AS _before",
    )


def _get_incoming_rows(
    dated_lines: DataFrame, superseded: Lookup, days: DataFrame, line_count: int
) -> DataFrame:
    """Return the fact rows of the latest invoice versions, clustered by timestamp date prefix."""
    current = superseded.join_to(dated_lines.dropna(subset=list(_VERSION)), "anti")
    distribution_hash = F.when(
        F.col("_by_line"), F.xxhash64(*current.columns)
    ).otherwise(F.xxhash64(*_VERSION))
    position_in_day = F.pmod(distribution_hash, 2**32) / 2**32
    positioned = current.join(F.broadcast(days), "_day").select(
        *current.columns,
        (F.col("_before") + F.col("_share") * position_in_day).alias("_place"),
    )
    deduplicated = sorted_distinct(
        positioned, ["_day", "source_file"], line_count, place="_place"
    )
    return loadable_rows(deduplicated)


def _get_daily_file_stats(fact_df: DataFrame) -> DataFrame:
    files = fact_df.groupBy(
        "invoice_date", "_metadata.file_name", "_metadata.file_size"
    ).count()
    return files.groupBy("invoice_date").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("files"),
        F.avg("file_size").alias("mean_bytes"),
    )


def _gcd(numbers: Column) -> Column:
    def euclid_step(pair: Column, _: Column) -> Column:
        return F.when(pair[1] == 0, pair).otherwise(F.array(pair[1], pair[0] % pair[1]))

    def pairwise_gcd(a: Column, b: Column) -> Column:
        return F.reduce(
            F.array_repeat(F.lit(0), _EUCLID_STEPS), F.array(a, b), euclid_step
        )[0]

    return F.reduce(numbers, F.lit(0).cast("bigint"), pairwise_gcd)
