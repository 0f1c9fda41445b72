"""Process a stream into stored tables with exactly-once semantics.

These jobs accept arbitrarily late data, so a watermark could never evict Spark's own state.
The stored table holds the state instead, and each micro-batch reads and rewrites only the
partitions it affects.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfpulse import storage
from shelfpulse.sinks.editions import Editions
from shelfpulse.sizing import is_small_input
from shelfpulse.sources.folders import JOURNAL_SCHEMA, record_deliveries
from shelfpulse.sources.tables import read_table, get_table_schema, get_table_path
from shelfpulse.workspace import make_unique_path


def process_available(
    stream: DataFrame, store: Editions, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Pass each new micro-batch to ``process_batch`` to commit under its batch ID, then stop.

    Spark replays an interrupted batch on restart. If that batch was already committed, it is
    skipped; otherwise, none of its earlier writes are visible. The streaming checkpoint is kept
    inside the store, so the two stay in sync.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.last_batch:
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_if_uncommitted).trigger(
        availableNow=True
    )
    writer.option(
        "checkpointLocation", _get_checkpoint_path(store)
    ).start().awaitTermination()


def get_interrupted_batch(store: Editions) -> int | None:
    """Return the ID of the batch that the previous run started but did not commit, if any."""
    batch_id = store.last_batch + 1
    was_started = storage.exists(
        store.spark, f"{_get_checkpoint_path(store)}/offsets/{batch_id}"
    )
    return batch_id if was_started else None


def stream_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory as a stream, using the declared schema of ``table_name``."""
    return _stream_parquet(spark, path, get_table_schema(table_name), files_per_batch)


def watch_folder(
    spark: SparkSession,
    root: str,
    journal_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files delivered under ``root``, emitting a file again if it is replaced.

    Deliveries are first recorded at ``journal_path``. ``files_per_batch`` counts the journal's
    Parquet files, not the delivered files.
    """
    record_deliveries(spark, root, journal_path)
    return _stream_parquet(spark, journal_path, JOURNAL_SCHEMA, files_per_batch)


def backfill(
    spark: SparkSession, data_dir: str, table_name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, with its rows unchanged.

    Batches consist of whole files, so a table with too few files is first split into more.
    """
    table_df = read_table(spark, data_dir, table_name)
    path = get_table_path(data_dir, table_name)
    if len(table_df.inputFiles()) < max(num_batches, 2):
        path = make_unique_path(spark, "backfill")
        num_files = num_batches * (
            1 if is_small_input(table_df) else spark.sparkContext.defaultParallelism
        )
        table_df.write.option(
            "maxRecordsPerFile", math.ceil(table_df.count() / num_files)
        ).parquet(path)
        table_df = spark.read.schema(table_df.schema).parquet(path)
    return stream_table(
        spark, path, table_name, math.ceil(len(table_df.inputFiles()) / num_batches)
    )


def _get_checkpoint_path(store: Editions) -> str:
    return f"{store.folder}/_progress"


def _stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))
