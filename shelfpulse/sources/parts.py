"""Split large CSV and JSON files on record boundaries, reading their byte ranges in parallel.

A line break or a brace may be quoted, so record boundaries depend on all preceding bytes. Tasks
first scan their ranges for both initial quote states (see ``line_scan`` and ``object_scan``). A
prefix scan over these small summaries then resolves the actual state of each range, and with it the
record boundaries. Finally, tasks fetch the bytes between consecutive boundaries. Files are read
twice, but their bytes are never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from shelfpulse.frames import with_columns, project
from shelfpulse.functions.records import DELIMITERS
from shelfpulse.functions.sql import comma_join, record, text
from shelfpulse.sizing import repartition_by_bytes
from shelfpulse.sources import line_scan, object_scan
from shelfpulse.sources.line_scan import MAX_RECORD_BYTES, open_if_unchanged
from shelfpulse.workspace import stage

# File table column that holds a large file's location, version and target part size.
LARGE_FILE = "large_file"
LARGE_FILE_TYPE = (
    "struct<root string, path string, size bigint, micros bigint, part_bytes bigint>"
)


def split_csv_files(
    files: DataFrame, keys: Sequence[str], delimiter: str | None, encoding: str | None
) -> DataFrame:
    """Split each ``large_file``, identified by ``keys``, into standalone CSV parts.

    Each part has a 0-based ``part_no``, ``is_last``, ``file_bytes`` starting with the header row,
    and the ``size_bytes`` and ``is_utf8`` of the whole file. A file with an unterminated quote
    yields a single part with null bytes. So does a file that is unreadable or has changed since it
    was listed, in which case the size is null too.
    """
    delimiters = DELIMITERS[delimiter] if delimiter else "".join(DELIMITERS.values())
    files = files.select(*keys, LARGE_FILE)

    def scan_files(df: DataFrame, skip_bom: bool) -> DataFrame:
        files_with_head = _add_column_from_file(
            with_columns(df, delimiters=text(delimiters), skips_mark=str(skip_bom)),
            "head struct<text_start: bigint, delimiter: string, header_end: bigint>",
            line_scan.read_head,
            ("delimiters", "skips_mark"),
        )
        return _scan_ranges(
            df, files_with_head, line_scan.scan_range, ("head", "start", "stop")
        )

    ranges = scan_files(files, skip_bom=encoding != "latin-1")
    if encoding is None:
        # If a file turns out to be Latin-1, its apparent byte order mark is data, so rescan it.
        false_bom_ranges = ranges.where("head.text_start > 0 AND NOT scan.is_utf8")
        if not false_bom_ranges.isEmpty():
            rescanned = scan_files(
                false_bom_ranges.select(*files.columns).distinct(), skip_bom=False
            )
            ranges = ranges.join(rescanned, list(keys), "left_anti").unionByName(
                rescanned
            )
    return _fetch_parts(
        ranges, keys, line_scan.read_part, ("header_end", "start", "stop")
    )


def split_json_files(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split JSON files like ``split_csv_files``. Non-final parts end in an empty placeholder object."""
    files = files.select(*keys, LARGE_FILE)
    files_with_head = with_columns(files, head=record(text_start="0L", header_end="0L"))
    ranges = _scan_ranges(
        files, files_with_head, object_scan.scan_range, ("start", "stop")
    )
    return _fetch_parts(ranges, keys, object_scan.read_part, ("start", "stop"))


def _scan_ranges(
    files: DataFrame,
    files_with_head: DataFrame,
    scan_fn: Callable[..., Any],
    arg_columns: Sequence[str],
) -> DataFrame:
    """Materialize one row per byte range, with the file's ``head`` and the range's ``scan`` result."""
    step = f"{LARGE_FILE}.part_bytes"
    size = f"{LARGE_FILE}.size"
    starts = f"sequence(head.text_start, greatest({size} - 1, head.text_start), {step})"
    ranges = project(
        files_with_head, *files.columns, "head", start=f"explode_outer({starts})"
    )
    ranges = with_columns(
        ranges,
        stop=f"least(start + {step}, {size})",
        **{LARGE_FILE: f"if(head IS NULL, NULL, {LARGE_FILE})"},
    )
    range_count, total_bytes = files.selectExpr(
        f"sum({size} div {step} + 1)", f"sum({size})"
    ).first()
    fields = (
        "plain_start: bigint, quoted_start: bigint, opens: boolean, stays_open: boolean"
    )
    column_ddl = f"scan struct<is_utf8: boolean, {fields}>"
    return stage(
        _add_column_from_file(
            repartition_by_bytes(ranges, range_count, total_bytes),
            column_ddl,
            scan_fn,
            arg_columns,
        )
    )


def _fetch_parts(
    ranges: DataFrame,
    keys: Sequence[str],
    read_fn: Callable[..., bytes],
    arg_columns: Sequence[str],
) -> DataFrame:
    """Derive parts from the scanned ranges and load their ``file_bytes`` with ``read_fn``."""
    parts = stage(_bounds(ranges, keys))
    part_count, total_bytes = parts.selectExpr(
        "count(*)", "sum(if(is_whole, stop - start, 0))"
    ).first()
    to_fetch = with_columns(parts, **{LARGE_FILE: f"if(is_whole, {LARGE_FILE}, NULL)"})
    return project(
        _add_column_from_file(
            repartition_by_bytes(to_fetch, part_count, total_bytes),
            "file_bytes binary",
            read_fn,
            arg_columns,
        ),
        *keys,
        "part_no",
        "size_bytes",
        "is_utf8",
        "file_bytes",
        is_last="stop <=> size_bytes",
    )


def _bounds(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each part's ``start`` and ``stop``. The windows process one small row per range.

    A range either preserves the quote state, toggles it, or resets it to a fixed value. The state
    after a range is therefore the value of the last reset with all later toggles applied.
    """
    partition_by = f"PARTITION BY {comma_join(keys)}"
    file_window = f"OVER ({partition_by})"
    running_window = f"OVER ({partition_by} ORDER BY start)"
    with_parity = with_columns(
        ranges,
        flips=f"count_if(scan.opens AND NOT scan.stays_open) {running_window} % 2 = 1",
    )
    last_reset = f"last(if(scan.opens = scan.stays_open, scan.opens != flips, NULL), true) {running_window}"
    quote_states = with_columns(
        with_parity, is_open=f"coalesce({last_reset}, false) != flips"
    )
    first_record_offset = (
        f"if(lag(is_open) {running_window}, scan.quoted_start, scan.plain_start)"
    )
    split_points = project(
        quote_states,
        *keys,
        LARGE_FILE,
        "head.header_end",
        size_bytes=f"if(bool_and(scan IS NOT NULL) {file_window}, {LARGE_FILE}.size, NULL)",
        is_utf8=f"bool_and(scan.is_utf8) {file_window}",
        ends_open=f"max_by(is_open, start) {file_window}",
        cut=f"if(row_number() {running_window} = 1, 0L, {first_record_offset})",
    )
    parts = with_columns(
        split_points.where("cut IS NOT NULL").withColumnRenamed("cut", "start"),
        stop=f"coalesce(lead(start) {running_window}, size_bytes)",
        part_no=f"row_number() {running_window} - 1",
    )
    longest_record_bytes = f"greatest(max(stop - start) {file_window} - {LARGE_FILE}.part_bytes, header_end)"
    is_splittable = f"size_bytes IS NOT NULL AND NOT ends_open AND {longest_record_bytes} < {MAX_RECORD_BYTES}"
    return with_columns(parts, is_whole=is_splittable).where("is_whole OR part_no = 0")


def _add_column_from_file(
    df: DataFrame,
    column_ddl: str,
    read_fn: Callable[..., Any],
    arg_columns: Sequence[str],
) -> DataFrame:
    """Add a column by calling ``read_fn`` with each row's opened ``large_file`` and ``arg_columns``.

    The value is null if the file is unavailable. Rows are yielded one at a time, so that a worker
    holds only one part in memory.
    """
    field: StructField = DataType.fromDDL(column_ddl)[0]
    name = field.name
    arrow_type = to_arrow_type(field.dataType)

    def read_value(row: dict[str, Any]) -> Any:
        if not (stream := row[LARGE_FILE] and open_if_unchanged(row[LARGE_FILE])):
            return None
        with stream:
            return read_fn(stream, *(row[column] for column in arg_columns))

    def append_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, row in enumerate(batch.to_pylist()):
                yield batch.slice(index, 1).append_column(
                    name, pa.array([read_value(row)], arrow_type)
                )

    return df.mapInArrow(append_values, StructType([*df.schema, field]))
