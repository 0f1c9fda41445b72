"""Derive metadata from a file table (``file_path, modified_at, file_bytes``) without parsing."""

from pyspark.sql import DataFrame

from shelfpulse.frames import aggregate, with_columns, has_column, project
from shelfpulse.functions import filenames, records
from shelfpulse.functions.sql import case_when, extract, matches, text, map_lookup
from shelfpulse.sizing import join_group_aggregates

EXPORT_FOLDER = "weekly/performance"
HISTORICAL_FOLDER = "historical"

# File extension patterns by format, matched case-insensitively.
FORMATS = {"csv": "csv", "json": "json", "workbook": "xlsx|xls|xlsm"}


def add_file_metadata(files_df: DataFrame) -> DataFrame:
    """Add ``file_name``, ``folder`` and ``format`` (null for hidden or unsupported files)."""
    name_expr = "substring_index(file_path, '/', -1)"
    format_cases = (
        (matches(name_expr, rf"(?i)\.(?:{extensions})\z"), text(fmt))
        for fmt, extensions in FORMATS.items()
    )
    return with_columns(
        files_df,
        file_name=name_expr,
        folder=f"left(file_path, length(file_path) - length({name_expr}) - 1)",
        format=case_when((f"startswith({name_expr}, '.')", "NULL"), *format_cases),
    )


def filter_data_files(files_df: DataFrame) -> DataFrame:
    return add_file_metadata(files_df).filter("format IS NOT NULL")


def mark_latest(files_df: DataFrame, order_by: str = "modified_at") -> DataFrame:
    """Set ``is_latest`` on one data file per folder, by ``modified_at`` or ``file_name``."""
    data_files_df = filter_data_files(files_df)
    latest_df = aggregate(
        data_files_df,
        ["folder"],
        _newest=f"max(struct({order_by}, file_path)).file_path",
    )
    flagged_df = with_columns(
        join_group_aggregates(data_files_df, latest_df, ["folder"]),
        is_latest="file_path = _newest",
    )
    return flagged_df.drop("_newest")


def inventory(files_df: DataFrame) -> DataFrame:
    """List data files with their size, latest-in-folder flag and metadata parsed from the name.

    Also accepts a metadata-only listing with ``size_bytes`` instead of ``file_bytes``.
    """
    size_expr = (
        "bigint(length(file_bytes))"
        if has_column(files_df, "file_bytes")
        else "size_bytes"
    )
    return project(
        mark_latest(files_df),
        "file_path",
        "file_name",
        suffix="lower(" + extract("file_name", r"(\.[^.]*)\z") + ")",
        size_bytes=size_expr,
        modified_at="modified_at",
        is_latest="is_latest",
        name_date=filenames.name_date("file_name"),
        name_vendor=filenames.name_vendor("file_name"),
    )


def infer_reporting_weeks(files_df: DataFrame) -> DataFrame:
    """Infer each data file's reporting week and year, and record the source of the year."""
    weeks_df = with_columns(
        filter_data_files(files_df), week_number=filenames.extract_week("file_name")
    )
    year_source_expr = case_when(
        (f"{filenames.extract_year('file_name')} IS NOT NULL", "'name'"),
        ("week_number IS NOT NULL", "'modified'"),
    )
    year_expr = filenames.infer_reporting_year("file_name", "modified_at")
    return project(
        with_columns(weeks_df, year_source=year_source_expr),
        "file_path",
        "week_number",
        week_year=f"if(year_source IS NULL, NULL, {year_expr})",
        year_source="year_source",
    )


def detect_csv_dialects(files_df: DataFrame) -> DataFrame:
    """Detect the encoding, byte order mark and delimiter of every readable CSV file."""
    delimiter_names = {char: name for name, char in records.DELIMITERS.items()}
    return project(
        add_file_metadata(files_df).filter("format = 'csv' AND file_bytes IS NOT NULL"),
        "file_path",
        encoding=f"if({records.is_utf8('file_bytes')}, 'utf-8', 'latin-1')",
        has_bom=records.has_byte_order_mark("file_bytes"),
        delimiter=map_lookup(
            records.detect_delimiter(records.decode_text("file_bytes")), delimiter_names
        ),
    )
