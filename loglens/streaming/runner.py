"""Write a stream to a store with exactly-once semantics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglens.sources import files
from loglens.sources.store import Commit, Store

# Keyword arguments for `DataStreamWriter.trigger`, such as `{"processingTime": "5 minutes"}`.
Trigger = Mapping[str, object]

# Process all available data, then stop.
AVAILABLE_NOW: Trigger = {"availableNow": True}

# State is unbounded without watermarks, so keep it on disk instead of on the heap (Spark's default).
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _configure_rocksdb_state_store(spark: SparkSession) -> None:
    if spark.conf.get(f"{_STATE_STORE_CONF_PREFIX}.providerClass", None) is None:
        spark.conf.set(
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled", "true"
        )
        spark.conf.set(f"{_STATE_STORE_CONF_PREFIX}.providerClass", _ROCKSDB_PROVIDER)


def start_stream(
    stream_df: DataFrame,
    store: Store,
    merge_fn: Callable[[Commit, DataFrame], object],
    trigger: Trigger = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies `merge_fn` to each micro-batch in a separate commit.

    Spark replays any batch that it has not logged as complete. The store commits the batch ID
    atomically with its rows, so a replayed batch is either reprocessed from scratch or skipped.
    The checkpoint is kept inside the store because neither is usable without the other.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.last_batch_id
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint in {store.path} is older than the stored tables"
            )
        if batch_id == last_batch_id:
            # Already committed, but Spark only saves aggregation state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(batch_id) as commit:
            merge_fn(commit, batch_df)

    _configure_rocksdb_state_store(stream_df.sparkSession)
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", files.join(store.path, "checkpoint"))
        .trigger(**trigger)
        .start()
    )
