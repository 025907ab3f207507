"""The file source and the exactly-once sink that all streaming jobs share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermart.schemas import Table
from ordermart.session import session_settings, temporary_scratch
from ordermart.sources.store import DraftVersion, Store

# Per-order state outgrows the heap, so use RocksDB unless the session configures another provider.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing_stream(
    spark: SparkSession, path: str, table: Table, max_files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    return reader.parquet(path)


def clear_stream_metadata(draft: DraftVersion) -> None:
    """Remove the stream and batch ids so the previous stream cannot resume into this store."""
    for metadata_key in ("stream_id", "batch_id"):
        draft.notes.pop(metadata_key, None)


def start_store_stream(
    stream: DataFrame,
    dest: str,
    process_batch: Callable[[DraftVersion, DataFrame], object],
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to a draft of the store at ``dest`` and publish it exactly once.

    The batch id is committed atomically with the tables, so a batch that Spark replays after a
    crash is detected and skipped. The query stops once all available data is processed, unless
    ``trigger_interval`` is set (e.g. "1 minute"). A restart resumes from the checkpoint. The state
    partition count is fixed on the first run: ``state_partitions`` if given, otherwise the shuffle
    partition count. Scratch tables are removed after each batch.
    """
    spark = stream.sparkSession

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        draft = Store(spark, dest).current().draft()
        if draft.notes.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"{dest} was filled by another stream, or its checkpoint is lost"
            )
        if batch_id <= draft.notes.get("batch_id", -1):
            # Spark only commits state for consumed batches, so write the replay to the noop sink.
            batch.write.format("noop").mode("append").save()
            return
        if batch_id > 0 and "stream_id" not in draft.notes:
            raise RuntimeError(
                f"{dest} was rebuilt under this stream; stream into a new folder"
            )
        with temporary_scratch():
            process_batch(draft, batch)
        draft.notes.update(stream_id=stream_id, batch_id=batch_id)
        draft.publish()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    settings = {
        name: spark.conf.get(name, None) or value
        for name, value in _STATE_STORE_SETTINGS.items()
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with session_settings(spark, settings):
        return writer.start(checkpointLocation=f"{dest}/_checkpoint")
