"""Run streaming queries that write micro-batches to output tables.

None of the streams uses a watermark: rows can arrive weeks late and must still be processed.
State is kept off the heap, in one of two places:

* Fixed-size aggregates per key use Spark's state store, backed by RocksDB.
* Sets of rows per key, as needed to deduplicate or to join two streams, use a persisted state table.
  Streaming deduplication and joins would shuffle every duplicate and keep every row on the executors.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from pestle.session import default_settings
from pestle.sinks.outputs import Outputs
from pestle.storage import Scratch

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def apply_batches(
    stream: DataFrame,
    outputs: Outputs,
    process_batch: Callable[[DataFrame, int], None],
    poll_every: timedelta | None,
    reduce: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows (after ``reduce``, if given) and its ID.

    Returns once all available files are processed or, if ``poll_every`` is set, polls for new files
    until the query is stopped. After a failure, Spark replays the last batch with the same ID.
    Using that ID as the write position makes the replay idempotent.

    Each batch is materialized to a scratch table first, so it is computed exactly once and its joins
    run in the caller's session, where adaptive query execution (AQE) can split skewed partitions.
    A stateful stream disables AQE in its own session.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(outputs.spark) as scratch:
            process_batch(
                scratch.store(reduce(batch_df) if reduce else batch_df, "batch"),
                batch_id,
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(
        materialize_and_process
    )
    if poll_every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_every.total_seconds()} seconds")
    with default_settings(outputs.spark, STATE_STORE_SETTINGS):
        query = writer.option("checkpointLocation", outputs.stream_checkpoint()).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
