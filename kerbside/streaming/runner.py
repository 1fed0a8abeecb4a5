"""File stream sources and a runner that applies each micro-batch to a store exactly once.

Each job processes all available data and then returns, so it can be scheduled as often as needed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from kerbside.schema import TABLE_SCHEMAS
from kerbside.sources.scratch import scratch_scope
from kerbside.sources.store import Commit, Store
from kerbside.sources.text_files import read_lines

BATCH_BYTES = 256 * 1024**3


def _create_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    # By default, Spark ignores new files with a timestamp over a week older than the latest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def watch_files(
    spark: SparkSession, folder: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream lines from text files arriving in a folder. Files are never split across batches."""
    return read_lines(_create_stream_reader(spark, batch_bytes), folder)


def watch_feed(
    spark: SparkSession, path: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream feed messages from a folder of Parquet files or from a single file."""
    # The file stream source rejects a plain file path, but accepts a glob matching only that file.
    parent, sep, name = str(path).rstrip("/").rpartition("/")
    reader = _create_stream_reader(spark, batch_bytes).option(
        "recursiveFileLookup", True
    )
    return reader.schema(TABLE_SCHEMAS["stop_updates"]).parquet(
        f"{parent}{sep}{{{name}}}"
    )


def process_available_batches(
    job_name: str,
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[Commit, DataFrame], object],
    post_batch_hook: Callable[[], object] | None = None,
) -> None:
    """Apply all available micro-batches of a job to the store, with one commit per batch.

    Spark may replay the last batch after a restart. The batch ID is committed atomically with its
    output, so already committed batches are skipped. ``post_batch_hook`` runs after every batch.
    """
    last_batch_key = f"last_batch/{job_name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.note(last_batch_key, -1):
            with scratch_scope(store.spark), store.commit() as commit:
                apply_batch(commit, batch_df)
                commit.note(last_batch_key, batch_id)
        if post_batch_hook:
            post_batch_hook()

    writer = stream_df.writeStream.option(
        "checkpointLocation", store.path(f"_streams/{job_name}")
    )
    query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
