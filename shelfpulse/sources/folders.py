"""Load folders as file tables, listed and read on the executors through ``pyarrow.fs``.

A drop zone must account for every file and detect files overwritten in place, which Spark's
built-in file sources do not do.
"""

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse import storage
from shelfpulse.frames import aggregate, with_columns, project
from shelfpulse.functions.sql import record, text
from shelfpulse.sizing import MAX_PART_BYTES, repartition_by_bytes
from shelfpulse.sources.dropzone import add_file_metadata
from shelfpulse.sources.listers import create_lister
from shelfpulse.sources.listing import list_files
from shelfpulse.sources.parts import LARGE_FILE, LARGE_FILE_TYPE
from shelfpulse.sources.sheets import HAS_DAILY_NAME
from shelfpulse.sources.tables import SCHEMAS, get_table_schema
from shelfpulse.workspace import stage

# The journal columns read by downstream jobs.
JOURNAL_SCHEMA = f"{get_table_schema('workbook_files')}, {LARGE_FILE} {LARGE_FILE_TYPE}"
# A file counts as redelivered when its modification time or size changes.
_FILE_VERSION_COLUMNS = ("file_path", "micros", "size")
_MODIFIED_AT_SQL = "CAST(timestamp_micros(micros) AS TIMESTAMP_NTZ)"


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """List ``file_path, modified_at, size_bytes`` under ``root`` without opening any file."""
    _, listing_df = _list_root(spark, root)
    return project(
        listing_df, "file_path", modified_at=_MODIFIED_AT_SQL, size_bytes="size"
    )


def read_folder(
    spark: SparkSession,
    root: str,
    part_bytes: int | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Read ``file_path, modified_at, file_bytes`` for all files under ``root``, or a single file.

    Contents are fetched only if ``file_bytes`` is used, and are null for unreadable files. For CSV
    or JSON files larger than ``part_bytes`` (default ``MAX_PART_BYTES``), ``large_file`` also holds
    the file's location, so ``read_sheets`` can read it in chunks of that size instead. Daily
    reports do not grow with the number of products and are never split.

    Copying a folder loses its modification times. In that case, pass ``arrivals`` with the
    ``file_path`` and original ``modified_at`` of each file to read. Prefer this to joining with the
    result: Spark estimates the result to be as small as the listing and would broadcast all file
    contents through the driver.
    """
    uri, listing_df = _list_root(spark, root)
    if arrivals is None:
        listing_df = with_columns(listing_df, modified_at=_MODIFIED_AT_SQL)
    else:
        listing_df = stage(
            listing_df.join(arrivals.select("file_path", "modified_at"), "file_path")
        )
    return _fetch_file_bytes(listing_df, uri, "true", part_bytes).select(
        *SCHEMAS["drop_files"], LARGE_FILE
    )


def record_deliveries(spark: SparkSession, root: str, journal_path: str) -> None:
    """Append new or modified files under ``root`` to the Parquet delivery journal.

    ``delivery_id`` increases with each appended batch. Unreadable files are retried on the next
    call. For a ``large_file``, the location is recorded instead of the contents.
    """
    (uri, listing_df), delivery_id = _list_root(spark, root), 1
    if storage.exists(spark, journal_path):
        schema = f"{JOURNAL_SCHEMA}, micros bigint, size bigint, was_read boolean"
        journal_df = spark.read.schema(schema).parquet(journal_path)
        delivery_id += (
            aggregate(journal_df, [], last="max(delivery_id)").first().last or 0
        )
        listing_df = listing_df.join(
            journal_df.filter("was_read"), list(_FILE_VERSION_COLUMNS), "left_anti"
        )
        if listing_df.isEmpty():
            return
    deliveries_df = with_columns(
        _fetch_file_bytes(
            with_columns(listing_df, modified_at=_MODIFIED_AT_SQL),
            uri,
            wanted=f"{LARGE_FILE} IS NULL",
        ),
        delivery_id=f"{delivery_id}L",
        was_read=f"file_bytes IS NOT NULL OR {LARGE_FILE} IS NOT NULL",
    )
    deliveries_df.drop("path").write.mode("append").parquet(journal_path)


def _list_root(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    if not storage.exists(spark, root):
        raise FileNotFoundError(f"{root} does not exist")
    uri = storage.to_arrow_uri(storage.qualify_path(spark, root))
    return uri, list_files(spark, create_lister(uri, storage.is_folder(spark, root)))


def _fetch_file_bytes(
    listing_df: DataFrame, uri: str, wanted: str, part_bytes: int | None = None
) -> DataFrame:
    """Add ``large_file``, and fetch ``file_bytes`` for rows matching the ``wanted`` predicate."""

    @F.arrow_udf("binary")
    def read_files_udf(paths: pa.Array) -> pa.Array:
        filesystem, _ = fs.FileSystem.from_uri(uri)

        def read_file(path: str) -> bytes | None:
            try:
                with filesystem.open_input_file(path) as file:
                    return file.read()
            except OSError:
                return None

        return pa.array(
            (path and read_file(path) for path in paths.to_pylist()), pa.binary()
        )

    max_bytes = f"{part_bytes or MAX_PART_BYTES.of(listing_df):d}L"
    is_large = (
        f"format IN ('csv', 'json') AND NOT {HAS_DAILY_NAME} AND size > {max_bytes}"
    )
    location_expr = record(
        root=text(uri), path="path", size="size", micros="micros", part_bytes=max_bytes
    )
    files_df = project(
        add_file_metadata(listing_df),
        *listing_df.columns,
        **{LARGE_FILE: f"if({is_large}, {location_expr}, NULL)"},
    )
    unsplit_bytes_expr = f"coalesce(sum(size) FILTER (WHERE {LARGE_FILE} IS NULL), 0)"
    repartitioned_df = repartition_by_bytes(
        files_df, *files_df.selectExpr("count(*)", unsplit_bytes_expr).first()
    )
    return repartitioned_df.withColumn(
        "file_bytes", read_files_udf(F.expr(f"if({wanted}, path, NULL)"))
    )
