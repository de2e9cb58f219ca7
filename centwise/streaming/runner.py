"""Start streaming queries whose output stays correct across failures and restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from centwise.sources import storage
from centwise.sources.scratch import scratch_scope
from centwise.sources.versioned import VersionedTable, create_empty_df

RETAINED_VERSIONS = 100

# Callback that takes a micro-batch and the label that identifies it.
BatchHandler = Callable[[DataFrame, str], None]

# Late rows are never dropped, so state is never evicted and must be stored on disk rather than
# on the executor heap. Session settings take precedence over these defaults.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Renames on a mounted file system are already atomic. The default manager may spawn a shell for each.
LOCAL_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamRun:
    """Streaming job configuration. Every ``start_*`` function takes one and returns its query.

    Attributes:
        checkpoint: a shared folder for progress and state. Reusing it resumes the job.
        drain: stop after processing the input available at startup, instead of running indefinitely.
        interval: the trigger interval, such as ``"5 minutes"``. Ignored when ``drain`` is set.
        keep_versions: the number of micro-batches to retain superseded rows for active readers.
            A run only deletes data that it wrote itself. None disables deletion.
    """

    checkpoint: str
    drain: bool = False
    interval: str = "0 seconds"
    keep_versions: int | None = RETAINED_VERSIONS

    def table(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
        n_buckets: int | None = None,
    ) -> VersionedTable:
        """Open the job's table at ``path``, creating an empty one if it does not exist."""
        if not VersionedTable(spark, path).version:
            VersionedTable.create(create_empty_df(spark, schema), path, keys, n_buckets)
        return VersionedTable(spark, path, self.keep_versions)


def start_table_job(
    stream: DataFrame,
    table: VersionedTable,
    write_batch: BatchHandler,
    run: StreamRun,
    *,
    mode: str = "append",
) -> StreamingQuery:
    """Use ``write_batch`` to commit each micro-batch to ``table`` under its label, exactly once.

    The handler may read the batch any number of times. For aggregations it must consume the
    entire batch, since Spark only saves state for what was computed.
    """

    def write_batch_once(batch_df: DataFrame, label: str) -> None:
        if table.has(label):
            batch_df.write.save(format="noop", mode="append")
        elif mode == "append":
            write_batch(batch_df, label)
        else:
            try:
                write_batch(batch_df.persist(), label)
            finally:
                batch_df.unpersist()

    return start_foreach_batch(stream, write_batch_once, run, mode=mode)


def start_foreach_batch(
    stream: DataFrame, handler: BatchHandler, run: StreamRun, *, mode: str = "append"
) -> StreamingQuery:
    """Pass each micro-batch of ``stream`` to ``handler``. A replayed batch keeps its label.

    Args:
        mode: ``update`` or ``complete`` for an aggregation, ``append`` for a stateless stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so it only changes when batch ids reset.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handler(batch_df, f"{query_id}/batch-{batch_id}")

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, run)


def start_parquet_sink(
    stream: DataFrame, folder: str, run: StreamRun
) -> StreamingQuery:
    """Append ``stream`` to a Parquet folder, with exactly-once semantics for Spark readers."""
    writer = stream.writeStream.format("parquet").option("path", folder)
    return _start_query(stream.sparkSession, writer, run)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, run: StreamRun
) -> StreamingQuery:
    trigger = {"availableNow": True} if run.drain else {"processingTime": run.interval}
    defaults = dict(STATE_DEFAULTS)
    if storage.is_local_path(spark, run.checkpoint):
        defaults |= LOCAL_CHECKPOINT_DEFAULTS
    # A query copies the session config on startup, so the defaults can be unset right afterwards.
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        return writer.trigger(**trigger).start(checkpointLocation=run.checkpoint)
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
