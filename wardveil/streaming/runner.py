"""A streaming file source and exactly-once sinks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardveil import catalog
from wardveil.errors import (
    DataValidationError,
    ConcurrentPublishError,
    require_settings,
)
from wardveil.operators.joins import upsert
from wardveil.sources.store import Draft, Store


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the table's catalog schema."""
    require_settings(folder=folder)
    reader = spark.readStream.schema(catalog.SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def _build_stream_writer(
    stream_df: DataFrame, target: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer triggered every ``interval`` (e.g. "1 minute"), or ``availableNow`` if unset."""
    require_settings(target=target)
    writer = stream_df.writeStream.option("checkpointLocation", f"{target}/_progress")
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def append_stream(
    stream_df: DataFrame, target: str, table: str, interval: str | None = None
) -> StreamingQuery:
    """Append the stream to a Parquet table. Readers see only files from committed batches."""
    return (
        _build_stream_writer(stream_df, target, interval)
        .format("parquet")
        .start(f"{target}/{table}.parquet")
    )


def commit_micro_batches(
    stream_df: DataFrame,
    target: str,
    write_batch: Callable[[DataFrame, Draft], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Commit each micro-batch of new or updated rows as one release of the target store.

    The release records the batch ID, so a batch replayed after a restart is not applied twice.
    It is still computed, because the streaming state must advance. Other jobs, such as compaction,
    may publish to the target concurrently; the batch is retried on a commit conflict.
    """
    store = Store(stream_df.sparkSession, target)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh()
        last_committed_id = store.notes.get("batch", -1)
        if batch_id < last_committed_id:
            raise DataValidationError(
                f"{target} has lost its progress: it is ahead of batch {batch_id}"
            )
        if batch_id == last_committed_id:
            batch_df.write.format("noop").mode("append").save()
            return
        try:
            with store.draft() as draft:
                write_batch(batch_df, draft)
                draft.notes["batch"] = batch_id
        except ConcurrentPublishError:
            commit_batch(batch_df, batch_id)

    return (
        _build_stream_writer(stream_df, target, interval)
        .outputMode("update")
        .foreachBatch(commit_batch)
        .start()
    )


def upsert_stream(
    totals_df: DataFrame,
    target: str,
    table: str,
    keys: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregate by upserting each batch's changed rows.

    Changes are first materialized as ``<table>_changes`` so that the state advances only once.
    """

    def upsert_batch(batch_df: DataFrame, draft: Draft) -> None:
        (changes_df,) = draft.write({f"{table}_changes": batch_df}).values()
        table_exists = table in draft.store
        draft.write(
            {
                table: (
                    upsert(draft.store.read(table), changes_df, keys)
                    if table_exists
                    else changes_df
                )
            }
        )

    return commit_micro_batches(totals_df, target, upsert_batch, interval)
