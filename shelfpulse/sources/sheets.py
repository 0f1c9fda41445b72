"""Read delivered files of any layout in one scan.

A *sheet* is a parsed file with its ``headers`` and its ``rows`` of string cells. A delivery is
usually a single value in the file table, a few megabytes at most, so per-file logic runs on that
row and no shuffle is needed to join cells to their headers.

A large file read from a file system is split into several sheets, its *parts*, which share its
headers. Each has a 0-based ``part_no``, a row offset ``rows_before`` and the file's total row count
``file_rows``. These columns are null for unsplit files, and absent if no file was split.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfpulse.frames import (
    aggregate,
    with_columns,
    with_columns_once,
    has_column,
    project,
    union_sources,
)
from shelfpulse.functions import records
from shelfpulse.functions.headers import ID_HEADER
from shelfpulse.functions.numbers import finite_or_null
from shelfpulse.functions.sql import case_when, cell_at, comma_join, let, matches, text
from shelfpulse.sizing import join_group_aggregates
from shelfpulse.sources.dropzone import EXPORT_FOLDER, add_file_metadata
from shelfpulse.sources.parts import LARGE_FILE, split_csv_files, split_json_files
from shelfpulse.workspace import stage

FILE_COLUMNS = (
    "file_path",
    "modified_at",
    "file_name",
    "folder",
    "format",
    "size_bytes",
)

# Sheet type predicates. File name conditions are separate from content conditions, so that Spark
# can push them down and skip other files before parsing.
HAS_DAILY_NAME = f"(format = 'csv' AND {matches('file_name', '(?i)daily')})"
IS_DAILY_REPORT = f"{HAS_DAILY_NAME} AND is_sound"
IS_LOADABLE = f"NOT {HAS_DAILY_NAME} AND is_sound AND size(headers) > 0"
HAS_ID_COLUMN = f"array_contains(headers, {text(ID_HEADER)})"
IN_EXPORT_FOLDER = (
    f"file_path LIKE {text(EXPORT_FOLDER + '/%')} AND folder = {text(EXPORT_FOLDER)}"
)
IS_EXPORT_CANDIDATE = (
    f"{IN_EXPORT_FOLDER} AND format != 'json' AND NOT {HAS_DAILY_NAME}"
)
IS_EXPORT = f"{IS_EXPORT_CANDIDATE} AND is_sound AND {HAS_ID_COLUMN}"
IS_FEED = f"{IS_LOADABLE} AND NOT ({IS_EXPORT})"


def read_sheets(
    files: DataFrame, delimiter: str | None = None, encoding: str | None = None
) -> DataFrame:
    """Parse each file into a sheet; a malformed file never fails the scan.

    ``is_sound`` is false if a file is not CSV or JSON, is unreadable, is truncated, or has a row with
    more cells than headers. Daily reports are ragged, so all their records are treated as data rows.
    The ``delimiter`` and ``encoding`` of CSV files are detected per file unless specified.
    """
    decoded_text = records.decode_text("file_bytes", encoding)
    records_expr = case_when(
        ("format = 'csv'", records.parse_csv_records(decoded_text, delimiter)),
        (
            "format = 'json'",
            records.parse_json_records(records.decode_text("file_bytes")),
        ),
    )
    small_files, large_files = _split_by_size(files)
    sheets = [
        sheets_from_records(
            with_columns_once(repartition_files(small_files), records=records_expr)
        )
    ]
    if "csv" in large_files:
        sheets.append(_parse_csv_parts(large_files["csv"], delimiter, encoding))
    if "json" in large_files:
        sheets.append(_parse_json_parts(large_files["json"], records.json_text))
    return union_sources(*sheets)


def _split_by_size(files: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the files small enough to read whole, and the large files grouped by format."""
    if not has_column(files, LARGE_FILE):
        return files, {}
    large_files = add_file_metadata(files.filter(f"{LARGE_FILE} IS NOT NULL"))
    formats = (row.format for row in large_files.select("format").distinct().collect())
    by_format = {name: large_files.filter(f"format = {text(name)}") for name in formats}
    return files.filter(f"{LARGE_FILE} IS NULL"), by_format


def _parse_csv_parts(
    files: DataFrame, delimiter: str | None, encoding: str | None
) -> DataFrame:
    parts = add_file_metadata(
        split_csv_files(files, _get_delivery_keys(files), delimiter, encoding)
    )
    decode_exprs = (
        records.decode_text("file_bytes", encoding or candidate)
        for candidate in records.ENCODINGS
    )
    records_expr = records.parse_csv_records(
        f"if(is_utf8, {comma_join(decode_exprs)})", delimiter
    )
    return _materialize_parts(
        sheets_from_records(with_columns_once(parts, records=records_expr), "part_no")
    )


def _parse_json_parts(files: DataFrame, render: Callable[[str], str]) -> DataFrame:
    """Parse JSON parts and align their rows to the file's headers, as a part may lack some keys."""
    keys = _get_delivery_keys(files)
    decode_exprs = (
        records.decode_text("file_bytes", candidate) for candidate in records.ENCODINGS
    )
    records_expr = records.parse_json_records(
        f"if(is_utf8, {comma_join(decode_exprs)})", render
    )
    parts = with_columns_once(
        add_file_metadata(split_json_files(files, keys)), records=records_expr
    )
    parts = with_columns(
        parts, records="slice(records, 1, size(records) - int(NOT is_last))"
    )
    sheets = _materialize_parts(sheets_from_records(parts, "part_no"))

    part_headers = project(
        sheets, *keys, "part_no", "posexplode(headers) AS (place, header)"
    )
    first_positions = aggregate(
        part_headers, (*keys, "header"), first="min(struct(part_no, place))"
    )
    ordered_headers = "sort_array(collect_list(struct(first, header))).header"
    with_file_headers = join_group_aggregates(
        sheets, stage(aggregate(first_positions, keys, _headers=ordered_headers)), keys
    )
    cell_expr = f"coalesce(get(_row, _place - 1), {render(text('null'))})"
    aligned_rows = let(
        f"transform(rows, _row -> transform(_places, _place -> {cell_expr}))",
        _places="transform(_headers, _header -> int(array_position(headers, _header)))",
    )
    return with_columns(
        with_file_headers,
        rows=f"if(headers != _headers, {aligned_rows}, rows)",
        headers="coalesce(_headers, headers)",
    ).drop("_headers")


def _materialize_parts(sheets: DataFrame) -> DataFrame:
    """Materialize parts and add their row offsets. One invalid part invalidates the whole file."""
    keys = _get_delivery_keys(sheets)
    sheets = stage(with_columns(sheets, _rows="bigint(size(rows))"))
    partition_by = f"PARTITION BY {comma_join(keys)}"
    part_stats = project(
        sheets,
        *keys,
        "part_no",
        is_sound=f"bool_and(is_sound) OVER ({partition_by})",
        rows_before=f"sum(_rows) OVER ({partition_by} ORDER BY part_no) - _rows",
        file_rows=f"sum(_rows) OVER ({partition_by})",
    )
    return join_group_aggregates(
        sheets.drop("is_sound", "_rows"), stage(part_stats), (*keys, "part_no")
    )


def filter_export_folder(files: DataFrame) -> DataFrame:
    """Keep only files in the export folder, so that no others are read."""
    return add_file_metadata(files).filter(IN_EXPORT_FOLDER).select(*files.columns)


def get_delivery_columns(df: DataFrame) -> list[str]:
    """Return the id column that distinguishes deliveries of the same path, if present."""
    return ["delivery_id"] if has_column(df, "delivery_id") else []


def _get_delivery_keys(df: DataFrame) -> list[str]:
    return ["file_path", "modified_at", *get_delivery_columns(df)]


def has_parts(sheets: DataFrame) -> bool:
    return has_column(sheets, "part_no")


def filter_first_parts(sheets: DataFrame) -> DataFrame:
    """Keep unsplit files and first parts, for logic that needs only file names and headers."""
    return sheets.filter("coalesce(part_no, 0) = 0") if has_parts(sheets) else sheets


def aggregate_across_parts(sheets: DataFrame, /, **measures: str) -> DataFrame:
    """Add file-level aggregates to each part. They are null for unsplit files."""
    keys = _get_delivery_keys(sheets)
    file_aggregates = aggregate(sheets.filter("part_no IS NOT NULL"), keys, **measures)
    return join_group_aggregates(sheets, stage(file_aggregates), keys)


def repartition_files(files: DataFrame) -> DataFrame:
    """Add file metadata and size, and repartition if the scan would otherwise leave cores idle."""
    with_metadata = with_columns(
        add_file_metadata(files), size_bytes="bigint(length(file_bytes))"
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.isStreaming or files.rdd.getNumPartitions() > parallelism:
        return with_metadata
    return with_metadata.repartition(parallelism, "file_path")


def sheets_from_records(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Split each file's ``records`` (null if it is unreadable) into headers and rows."""
    has_extra_cells = "exists(records, _record -> size(_record) > size(records[0]))"
    has_no_header = f"{HAS_DAILY_NAME} OR size(records) = 0"
    return project(
        parsed,
        *FILE_COLUMNS,
        *get_delivery_columns(parsed),
        *extra_columns,
        is_sound=f"records IS NOT NULL AND ({HAS_DAILY_NAME} OR NOT {has_extra_cells})",
        headers=f"if({has_no_header}, array(), records[0])",
        rows=f"if({has_no_header}, records, slice(records, 2, size(records)))",
    )


def manifest(sheets: DataFrame) -> DataFrame:
    """List each file's shape and load status: skipped, unsupported, failed, empty or loaded."""
    max_row_width = "coalesce(array_max(transform(rows, _row -> size(_row))), 0)"
    row_count = "coalesce(file_rows, size(rows))" if has_parts(sheets) else "size(rows)"
    return project(
        filter_first_parts(sheets),
        "file_path",
        status=_load_status_sql(row_count),
        row_count=f"if(is_sound, bigint({row_count}), NULL)",
        column_count=f"if(is_sound, if({HAS_DAILY_NAME}, {max_row_width}, size(headers)), NULL)",
        file_size_kb="size_bytes / 1024D",
        modified_at="modified_at",
    )


def _load_status_sql(row_count: str) -> str:
    return case_when(
        ("format IS NULL", "'skipped'"),
        ("NOT is_sound", "if(format = 'workbook', 'unsupported', 'failed')"),
        (f"{row_count} = 0", "'empty'"),
        otherwise="'loaded'",
    )


def get_rejected_files(sheets: DataFrame, accept_condition: str) -> DataFrame:
    """Return ``file_path, reason`` for the data files that do not meet ``accept_condition``."""
    reason = case_when(
        ("size_bytes IS NULL", "'unreadable'"),
        (
            "lacks_sheet" if has_column(sheets, "lacks_sheet") else "false",
            "'no such sheet'",
        ),
        ("NOT is_sound", "if(format = 'workbook', 'unsupported workbook', 'broken')"),
        (HAS_DAILY_NAME, "'daily report'"),
        ("size(headers) = 0", "'empty'"),
        (f"NOT {HAS_ID_COLUMN}", "'no id column'"),
        otherwise="'unsupported format'",
    )
    rejected = filter_first_parts(sheets).filter(
        f"format IS NOT NULL AND NOT coalesce({accept_condition}, false)"
    )
    return project(rejected, "file_path", reason=reason)


def classify_files(sheets: DataFrame) -> DataFrame:
    """Classify readable deliveries by file name, falling back to their headers."""
    name_patterns = {
        "daily": "(?i)daily",
        "historical": "(?i:historical)|T12M_",
        "weekly": "(?i)weekly",
        "ratings": "(?i)ratings",
    }
    header_patterns = {"weekly": "(?i)week", "historical": "(?i)t12m"}
    classified = with_columns(
        filter_first_parts(sheets).filter(f"{IS_LOADABLE} OR {IS_DAILY_REPORT}"),
        by_name=case_when(
            *(
                (matches("file_name", pattern), text(kind))
                for kind, pattern in name_patterns.items()
            )
        ),
        by_headers=case_when(
            *(
                (
                    f"exists(headers, _header -> {matches('_header', pattern)})",
                    text(kind),
                )
                for kind, pattern in header_patterns.items()
            )
        ),
    )
    return project(
        classified,
        "file_path",
        kind="coalesce(by_name, by_headers, 'unknown')",
        decided_by="nvl2(by_name, 'name', nvl2(by_headers, 'headers', 'none'))",
    )


def explode_sheet_rows(sheets: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode sheets into rows of ``file_path``, ``extra_columns``, 1-based ``row_no`` and ``cells``."""
    row_offset = "coalesce(rows_before, 0L)" if has_parts(sheets) else "0L"
    explode_expr = "posexplode_outer(rows) AS (row_no, cells)"
    rows = project(
        sheets, "file_path", *extra_columns, explode_expr, _before=row_offset
    )
    return with_columns(
        rows.filter("cells IS NOT NULL"), row_no="_before + row_no + 1"
    ).drop("_before")


def explode_sheet_cells(sheets: DataFrame) -> DataFrame:
    """Return one row per raw cell, with its header; short rows are padded with empty cells.

    Daily reports have no headers, so their cells are identified by position only.
    """
    headers = "if(size(headers) > 0, headers, array_repeat(string(NULL), size(cells)))"
    cells = explode_sheet_rows(sheets, "headers").selectExpr(
        "file_path",
        "row_no",
        "cells",
        f"posexplode_outer({headers}) AS (place, raw_header)",
    )
    return project(
        cells.filter("place IS NOT NULL"),
        "file_path",
        "row_no",
        column_no="place + 1",
        raw_header="raw_header",
        raw_value=cell_at("cells", "place + 1"),
    )


def read_json_scalars(files: DataFrame) -> DataFrame:
    """Read JSON files as sheets whose cells are raw JSON tokens, including any quotes."""

    def identity(token: str) -> str:
        return token

    records_expr = records.parse_json_records(
        records.decode_text("file_bytes"), identity
    )
    small_files, large_files = _split_by_size(files)
    json_files = repartition_files(small_files).filter("format = 'json'")
    sheets = sheets_from_records(with_columns_once(json_files, records=records_expr))
    if "json" in large_files:
        sheets = union_sources(sheets, _parse_json_parts(large_files["json"], identity))
    return sheets


def extract_json_values(scalars: DataFrame) -> DataFrame:
    """Return one row per non-null JSON value, with numbers and text in separate columns."""
    values = explode_sheet_cells(scalars.filter(IS_LOADABLE)).filter(
        "raw_value != 'null'"
    )
    is_number = matches("raw_value", r"\A[-\d]")
    return project(
        values,
        "file_path",
        "row_no",
        field_name="raw_header",
        text_value=f"if({is_number}, NULL, {records.json_text('raw_value')})",
        number_value=f"if({is_number}, {finite_or_null('double(raw_value)')}, NULL)",
    )
