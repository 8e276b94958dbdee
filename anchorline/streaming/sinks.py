"""Exactly-once streaming sinks.

With a trigger `interval` such as "1 minute", a query runs until stopped. Without one, it processes
all available data and terminates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from anchorline.sources.partitions import PartitionedTable
from anchorline.sources.store import TableStore
from anchorline.sources.workspace import settings

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_to_parquet(
    stream_df: DataFrame,
    path: str,
    interval: str | None = None,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Append to a Parquet directory. Read from its root path to see only committed batches."""
    writer = stream_df.writeStream.format("parquet").option("path", path)
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    return _start_query(stream_df, writer, path, interval)


def write_each_batch(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each transformed micro-batch to its own `batch_id` partition of a plain Parquet table.

    Writes are idempotent: a batch replayed after a restart has the same ID, so it cannot add
    duplicate rows.
    """
    table = PartitionedTable(stream_df.sparkSession, path, "batch_id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace_one(transform(batch_df), batch_id)

    return _start_query(
        stream_df, stream_df.writeStream.foreachBatch(write_batch), path, interval
    )


def commit_each_batch(
    stream_df: DataFrame,
    store: TableStore,
    apply_batch: Callable[..., None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `apply_batch(batch_df, batch_id=...)` for each uncommitted micro-batch.

    The callback must commit to `store` and record `batch_id` in the commit's `notes`. Spark replays
    a batch if the query stopped between that commit and its own checkpoint. The recorded ID
    identifies the replay, so the batch is not applied twice.
    """

    def apply_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get("batch_id", -1):
            apply_batch(batch_df, batch_id=batch_id)
        else:
            # Stateful operators commit their state only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        apply_if_uncommitted
    )
    return _start_query(stream_df, writer, store.path, interval)


def _start_query(
    stream_df: DataFrame, writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    spark = stream_df.sparkSession
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    missing_conf = {
        key: value
        for key, value in _ROCKSDB_STATE_CONF.items()
        if not spark.conf.get(key, None)
    }
    with settings(spark, missing_conf):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{path}/_checkpoint")
            .start()
        )
