"""File writers for Parquet tables and CSV reports with a header row."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from shelfpulse import storage
from shelfpulse.concurrency import run_concurrently
from shelfpulse.frames import observe_metrics
from shelfpulse.workspace import make_unique_path, stage

# Use standard CSV quoting and preserve whitespace in field values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_tables(folder: str, /, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each table as Parquet to ``<folder>/<name>`` and return the re-read DataFrames."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (
        partial(stage, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *write_tasks), strict=True))


def write_csv(df: DataFrame, path: str) -> int:
    """Write CSV files with headers to a new folder and return the row count."""
    observed_df, observation = observe_metrics(df, rows="count(*)")
    observed_df.write.options(**CSV_OPTIONS).csv(path)
    return observation.get["rows"]


def write_csv_reports(folder: str, reports: Mapping[str, DataFrame]) -> dict[str, int]:
    """Write each report to ``<folder>/<name>`` and return the row counts by report name."""
    spark = next(iter(reports.values())).sparkSession
    write_tasks = (
        partial(write_csv, df, f"{folder}/{name}") for name, df in reports.items()
    )
    return dict(zip(reports, run_concurrently(spark, *write_tasks), strict=True))


def write_csv_file(dimension_df: DataFrame, path: str, sort_column: str) -> None:
    """Write a small, manually maintained dimension table as a single sorted CSV file.

    The output is fully staged in the shared folder before ``path`` is replaced, so the DataFrame
    can safely be derived from the file it overwrites.
    """
    spark = dimension_df.sparkSession
    staging_dir = make_unique_path(spark, "draft")
    dimension_df.repartition(1).sortWithinPartitions(sort_column).write.options(
        **CSV_OPTIONS
    ).csv(staging_dir)
    (part_file,) = (
        name for name in storage.list_names(spark, staging_dir) if name.endswith(".csv")
    )
    storage.replace_file(spark, f"{staging_dir}/{part_file}", path)
