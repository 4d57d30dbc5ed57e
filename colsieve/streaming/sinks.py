"""Exactly-once streaming sinks. A restarted query resumes from its checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from colsieve.sources.shared import is_local, materialize
from colsieve.sources.stored import BucketedTable

# Keep state off-heap in RocksDB, with changelog checkpointing so each batch uploads only changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# The state partition count is fixed at first start, so leave room for the cluster to scale up.
_MIN_CLUSTER_PARTITIONS = 200


def merge_stream_into(
    stream: DataFrame,
    table: BucketedTable,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    merge_fn: Callable[[DataFrame], DataFrame],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate each micro-batch and merge the result into the affected buckets of ``table``.

    Each table version is labelled with its batch ID, which makes replaying a batch idempotent.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_label = f"batch{batch_id}"
        if table.label == batch_label:
            # Already merged, but the rows must be consumed for the state store to commit the batch.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(materialize(aggregate_fn(batch_df)), merge_fn, batch_label)

    return _start_query(
        stream, stream.writeStream.foreachBatch(merge_batch), checkpoint_dir, interval
    )


def append_stream_to(
    stream: DataFrame, path: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append the stream to a Parquet table whose metadata log exposes only committed batches."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return _start_query(stream, writer, checkpoint_dir, interval)


def _start_query(
    stream: DataFrame,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start the query, triggering every ``interval`` or, if unset, ``availableNow``.

    A query copies the session config when it starts, so defaults are set only for that call.
    """
    spark = stream.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores if is_local(spark) else max(num_cores, _MIN_CLUSTER_PARTITIONS)
    )
    default_conf = {
        **_STATE_STORE_CONF,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    unset_keys = [key for key in default_conf if spark.conf.get(key, None) is None]
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    try:
        for key in unset_keys:
            spark.conf.set(key, default_conf[key])
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
