"""Shared streaming helpers for reading a feed, deduplicating it, and committing each micro-batch exactly once.

Reviews may arrive years late and must still be counted, so no job uses a watermark. A job is a function
that returns a configured writer, which :func:`start` runs indefinitely or until it has caught up.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, min_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reviewmart.plans.load.cleaning import (
    complete_reviews,
    hash_text_columns,
    with_fingerprint,
)
from reviewmart.schemas import ROW_NO, Fields, to_ddl
from reviewmart.session import temporary_settings
from reviewmart.sources.scratch import materialize, scratch_scope
from reviewmart.sources.store import TableStore

BATCHES_PER_COMPACTION = 25

# State is never evicted, so keep it on disk rather than on the heap. Session config overrides these defaults.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(spark: SparkSession, folder: str, fields: Fields) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` and its subdirectories as a stream."""
    return (
        spark.readStream.schema(to_ddl(fields))
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def fingerprinted_reviews(feed: DataFrame) -> DataFrame:
    """Return the feed's complete reviews with the same fingerprint that the batch load computes."""
    return with_fingerprint(
        hash_text_columns(complete_reviews(feed), keeping=["language"])
    )


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit ``row_no`` and ``columns`` of the first row per ``fingerprint``, in the micro-batch where it arrives.

    ``dropDuplicates`` would keep an arbitrary row of that batch and send all duplicates to one task.
    An aggregation keeps the lowest ``row_no`` and combines duplicates before the shuffle. It emits a key
    on every update, so the batch timestamp, which is stable across restarts, identifies the first one.
    """
    aggregated_df = (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy("fingerprint")
        .agg(
            F.min(ROW_NO).alias(ROW_NO),
            *(min_by(name, ROW_NO).alias(name) for name in columns),
            expr("min(batch_time) = max(batch_time) AS is_first"),
        )
    )
    return aggregated_df.filter("is_first").select(ROW_NO, *columns)


def foreach_batch_writer(
    stream: DataFrame, location: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer for the store at ``location`` that passes each materialized micro-batch to ``process_batch``.

    The batch is read back in the caller's session because the stream's session has adaptive query execution
    disabled. The checkpoint is kept under ``location``, and the store's small writes are compacted periodically.
    """
    spark = stream.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(materialize(batch_df, spark), batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            store = TableStore(spark, location)
            store.compact()
            store.commit()

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{location}/_checkpoint"
    )
    return writer.foreachBatch(handle_batch)


def exactly_once_writer(
    stream: DataFrame,
    location: str,
    update_store: Callable[[TableStore, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that applies ``update_store`` to each micro-batch with exactly-once semantics.

    The batch ID is committed atomically with the tables, so a retry of a committed batch is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, location)
        if not store.has_batch(batch_id):
            update_store(store, batch_df)
            store.commit(batch_id)

    return foreach_batch_writer(stream, location, process_batch)


def start(
    spark: SparkSession,
    job: DataStreamWriter,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a job with ``every`` as its trigger interval. Without one, process the available data and stop.

    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first run.
    """
    settings = {
        key: spark.conf.get(key, None) or default
        for key, default in _STATE_SETTINGS.items()
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    # A query copies the session config on start, so the original settings can be restored immediately.
    with temporary_settings(spark, settings):
        return (
            job.trigger(processingTime=every)
            if every
            else job.trigger(availableNow=True)
        ).start()
