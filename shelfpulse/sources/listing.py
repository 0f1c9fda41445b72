"""List a directory tree on the executors, in pages of bounded size.

Spark's built-in listing skips empty files and paths with a leading underscore or dot, and collects
the result on the driver. This listing is a DataFrame instead. Each pass distributes the pending
folders or name ranges across tasks, which stream back files and further pending entries. Files
listed by name only are then range-partitioned by path to fetch their metadata.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from shelfpulse.frames import union_sources
from shelfpulse.sources.listers import ListingEntry, Lister
from shelfpulse.workspace import checkpoint, checkpoint_with_metrics

PAGE_SIZE = 1000
_PAGES_PER_TASK = 100
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "file_path": pa.string(),
        "size": pa.int64(),
        "micros": pa.int64(),
        "is_pending": pa.bool_(),
        "after": pa.string(),
        "until": pa.string(),
    }
)


def list_files(
    spark: SparkSession, lister: Lister, page_size: int = PAGE_SIZE
) -> DataFrame:
    """List ``path``, ``file_path``, ``size`` and mtime (``micros``) of each file under the root.

    Every pass is checkpointed, so the result stays stable when files are later added or removed.
    """
    parallelism = spark.sparkContext.defaultParallelism
    entries_df = spark.createDataFrame(
        pa.Table.from_pylist([lister.root()._asdict()], _ENTRY_SCHEMA)
    )
    pass_dfs = [entries_df]
    pending_count = 1
    missing_size_count = 0

    def list_entries(folders: Iterable[ListingEntry]) -> Iterator[ListingEntry]:
        return chain.from_iterable(
            lister.entries(folder, page_size) for folder in folders
        )

    while pending_count:
        pending_df = entries_df.where("is_pending").repartition(
            min(pending_count, parallelism)
        )
        entries_df, counts = checkpoint_with_metrics(
            _map_pages(pending_df, list_entries, page_size),
            pending="count_if(is_pending)",
            unseen="count_if(NOT is_pending AND size IS NULL)",
        )
        pass_dfs.append(entries_df)
        pending_count = counts["pending"]
        missing_size_count = missing_size_count + counts["unseen"]

    files_df = union_sources(*pass_dfs).where("NOT is_pending")
    if missing_size_count:
        num_pages = -(-missing_size_count // page_size)
        num_partitions = max(min(num_pages, parallelism), num_pages // _PAGES_PER_TASK)
        missing_size_df = files_df.where("size IS NULL").repartitionByRange(
            num_partitions, "path"
        )
        files_df = files_df.union(
            checkpoint(_map_pages(missing_size_df, lister.looked_at, page_size))
        )
    return files_df.where("size IS NOT NULL").select(
        "path", "file_path", "size", "micros"
    )


def _map_pages(
    entries_df: DataFrame,
    transform: Callable[[tuple[ListingEntry, ...]], Iterable[ListingEntry]],
    page_size: int,
) -> DataFrame:
    """Apply ``transform`` to each page of entries and emit the results in page-sized batches."""
    schema = _ENTRY_SCHEMA

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_entries = (
            ListingEntry(**row) for batch in batches for row in batch.to_pylist()
        )
        results = chain.from_iterable(map(transform, batched(input_entries, page_size)))
        for page in batched(results, page_size):
            yield pa.record_batch(list(zip(*page, strict=True)), schema=schema)

    return entries_df.mapInArrow(transform_batches, from_arrow_schema(schema))
