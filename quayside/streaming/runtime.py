"""Shared streaming utilities: the file source, checkpointing and exactly-once commits."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from quayside.filesystem import glob_escape
from quayside.frames import ddl
from quayside.scratch import scratch_scope
from quayside.session import preferring
from quayside.sources.records import record_types
from quayside.sources.store import Change, Store
from quayside.spec import FeedSpec

# Spark skips files much older than the newest one, but a file's modification time can be long before
# its delivery. A limit of a million years effectively disables the check.
MAX_FILE_AGE = "365000000d"

STREAM_SETTINGS = {
    # Spark keeps state on the executor heap by default, which cannot hold weeks of sales.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output waits for a watermark, so state eviction can be deferred until new data arrives.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_records(spark: SparkSession, inbox: str, spec: FeedSpec) -> DataFrame:
    """Read a feed's records as a stream. Each delivery is a Parquet directory moved atomically into ``inbox``."""
    reader = spark.readStream.schema(ddl(record_types(spec))).option(
        "maxFileAge", MAX_FILE_AGE
    )
    return reader.parquet(f"{glob_escape(inbox)}/*")


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    handler: Callable[[DataFrame], Change],
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch to ``handler`` and commit the returned change exactly once.

    ``handler`` must evaluate the whole batch, and only once. The batch id is committed with the change
    to detect batches that Spark replays after a failure. With an ``interval`` such as "1 minute", the
    query runs until stopped. Otherwise it processes the available data and terminates.
    """
    marker_key = f"stream/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.marks.get(marker_key, -1):
            # A replayed batch must still be evaluated, or its streaming state would not be saved.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with scratch_scope(store.spark):
            store.commit(handler(batch_df), Change(marks={marker_key: batch_id}))

    writer = stream.writeStream.foreachBatch(process_batch).outputMode("update")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config on start. Set these temporarily so other queries are unaffected.
    with preferring(store.spark, STREAM_SETTINGS):
        return writer.start(checkpointLocation=f"{store.root}/streams/{name}")


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``columns`` once, in the micro-batch where it first appears.

    One of the columns should have a watermark to bound the state. ``dropDuplicates`` would shuffle
    every duplicate of a row to one task, whereas partial aggregation combines them before the shuffle.
    A combination is new if all of its occurrences are in the same micro-batch.
    """
    timestamped_df = stream.withColumn("_micro_batch", current_timestamp())
    flagged_df = timestamped_df.groupBy(*columns).agg(
        (F.min("_micro_batch") == F.max("_micro_batch")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")
