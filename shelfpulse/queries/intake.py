"""Queries for drop zone file metadata and raw file contents."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.plans import intake
from shelfpulse.queries import inputs
from shelfpulse.sources import dropzone, sheets
from shelfpulse.sources.tables import read_table
from shelfpulse.workspace import make_unique_path, stage


def _read_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drop_files")


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List data files with size, a latest-in-folder flag, and the date and vendor in the name."""
    return dropzone.inventory(_read_drop_files(spark, data_dir))


def file_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each data file's reporting week and year from its name and arrival time."""
    return dropzone.infer_reporting_weeks(_read_drop_files(spark, data_dir))


def dialect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding and delimiter of each CSV file."""
    return dropzone.detect_csv_dialects(_read_drop_files(spark, data_dir))


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest with each file's size, shape and ingestion status.

    The status is loaded, empty, failed, unsupported or skipped.
    """
    return intake.write_manifest(
        inputs.sheets(spark, data_dir), make_unique_path(spark, "intake")
    )


def file_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each readable file as daily, historical, weekly, ratings or unknown."""
    return sheets.classify_files(inputs.sheets(spark, data_dir))


def raw_cell_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the unmodified cells of every CSV file and read them back."""
    csv_sheets_df = inputs.sheets(spark, data_dir).filter("format = 'csv'")
    return intake.archive_cells(csv_sheets_df, make_unique_path(spark, "raw"))


def latest_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of each folder's latest data file, or report it as rejected if unreadable."""
    latest_files_df = stage(
        dropzone.mark_latest(_read_drop_files(spark, data_dir)).filter("is_latest")
    )
    latest_sheets_df = stage(sheets.read_sheets(latest_files_df))
    is_readable = f"({sheets.IS_LOADABLE} OR {sheets.IS_DAILY_REPORT})"
    intake.report_rejections(
        latest_sheets_df, is_readable, make_unique_path(spark, "latest")
    )
    return sheets.explode_sheet_cells(latest_sheets_df.filter(is_readable))


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all JSON files into one long-format table and report malformed files."""
    scalars_df = sheets.read_json_scalars(_read_drop_files(spark, data_dir))
    intake.report_rejections(scalars_df, "is_sound", make_unique_path(spark, "json"))
    return sheets.extract_json_values(scalars_df)


def workbook_scan(
    spark: SparkSession, data_dir: str, sheet: str | int | None = None
) -> DataFrame:
    """Read the typed cells of each workbook, from all sheets or only the given sheet.

    Files that are not valid workbooks, or that lack the requested sheet, are reported.
    """
    files_df = read_table(spark, data_dir, "workbook_files")
    return intake.scan_workbooks(files_df, make_unique_path(spark, "workbooks"), sheet)
