"""Monitor incoming daily files by joining them with their load requests. No files are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.jobs.loading import validate_requests
from tillbook.sources.landing import classify_files
from tillbook.sources.totals import TotalsTable
from tillbook.sources.warehouse import Warehouse
from tillbook.storage import checkpoint
from tillbook.streaming.batches import start_foreach_batch

# Number of salt buckets for each file's requests. The salted join key is part of the stored state.
_WAYS = 8

_SCHEMA = (
    "file_path string, early_calls bigint, later_calls bigint, first_call_at timestamp"
)


def file_statuses(warehouse: Warehouse) -> DataFrame:
    """Return each daily file's status and its load request counts before and after arrival.

    ``status`` is ``once`` for one request after arrival, ``repeated`` for several, ``too_early``
    if all requests preceded the file, and ``never_called`` if there were no requests.
    """
    status = (
        F.when(F.col("later_calls") == 1, "once")
        .when(F.col("later_calls") > 1, "repeated")
        .when(F.col("early_calls") > 0, "too_early")
        .otherwise("never_called")
    )
    return _open_request_counts_table(warehouse).read().withColumn("status", status)


def start_load_watch(
    files_df: DataFrame,
    requests_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that counts load requests per file using a stream-stream join.

    A request is counted as soon as both it and its file have arrived, in either order.
    """
    daily_files_df = (
        classify_files(files_df)
        .where("kind = 'daily'")
        .select("file_path", "modified_at")
    )
    salt = F.pmod(F.hash("request_id"), _WAYS).alias("way")
    salted_requests_df = validate_requests(requests_df, "received_at").select(
        "file_path", "received_at", salt
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(_WAYS - 1)))
    matched_df = daily_files_df.withColumn("way", all_salts).join(
        salted_requests_df, ["file_path", "way"]
    )
    events_df = matched_df.unionByName(
        daily_files_df, allowMissingColumns=True
    ).selectExpr(
        "file_path",
        "if(received_at < modified_at, 1L, 0L) AS early_calls",
        "if(received_at >= modified_at, 1L, 0L) AS later_calls",
        "if(received_at >= modified_at, received_at, NULL) AS first_call_at",
    )
    table = _open_request_counts_table(warehouse)

    def update_counts(batch_df: DataFrame, change_id: str) -> None:
        # Force the join to run and commit its state, even when the table skips a replayed batch.
        table.add(checkpoint(batch_df), change_id)

    return start_foreach_batch(events_df, warehouse, "load_watch", update_counts, every)


def _open_request_counts_table(warehouse: Warehouse) -> TotalsTable:
    return TotalsTable.open(warehouse, "load_watch", _SCHEMA, _merge_request_counts)


def _merge_request_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("file_path").agg(
        F.sum("early_calls").alias("early_calls"),
        F.sum("later_calls").alias("later_calls"),
        F.min("first_call_at").alias("first_call_at"),
    )
