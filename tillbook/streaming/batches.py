"""Start streaming queries that write to warehouse tables through ``foreachBatch``.

Late data is never dropped, so there is no watermark and Spark cannot evict state. State is
therefore kept off the heap: either in RocksDB, or in partitioned tables where each micro-batch
reads only the affected partitions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.warehouse import Warehouse

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_fn: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each micro-batch and its change ID.

    The change ID is an idempotency key: it stays the same if the batch is replayed after a restart.

    ``every`` is a trigger interval such as ``5 minutes``. If omitted, the query processes all
    available data and stops. Its checkpoint is stored under ``name`` in the warehouse, alongside
    the tables it writes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_fn(batch_df, f"{name}-{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.folder}/_streams/{name}")
        .trigger(**trigger)
    )
    # A query copies the session config on start, so the previous provider can be restored after.
    conf = stream_df.sparkSession.conf
    previous_provider = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.set(_STATE_STORE, previous_provider)
