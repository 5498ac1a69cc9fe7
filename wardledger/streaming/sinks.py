"""Helpers for writing streams to tables without data loss or duplicates across restarts."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardledger.scratch import scratch_scope
from wardledger.session import SHUFFLE_PARTITIONS, is_local, session_setting

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _use_state_store_defaults(spark: SparkSession) -> AbstractContextManager:
    """Apply local or cluster state store defaults for a new query, unless already configured in the session.

    On a cluster, use RocksDB because unbounded state would outgrow the executor heaps. In local mode, use one
    shuffle partition per core because each of Spark's default 200 would write state files in every batch.
    """
    if is_local(spark):
        key = SHUFFLE_PARTITIONS
        value = str(spark.sparkContext.defaultParallelism)
    else:
        key, value = _STATE_STORE_CONF, _ROCKSDB_PROVIDER
    return (
        nullcontext()
        if spark.conf.get(key, None)
        else session_setting(spark, key, value)
    )


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `process_batch`.

    `every` is a trigger interval such as "1 minute". If omitted, the query processes all available input and stops.
    """

    def process_in_scratch_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            process_batch(batch, batch_id)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_state_store_defaults(stream.sparkSession):
        return writer.foreachBatch(process_in_scratch_scope).start()
