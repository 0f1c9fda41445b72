"""Refresh the manually maintained dimensions: watch lists, vendor map and fiscal calendar."""

import logging

from pyspark.sql import DataFrame

from shelfpulse.operators.calendars import build_default_calendar
from shelfpulse.operators.catalog import merge_watch_lists
from shelfpulse.operators.vendors import refreshed_vendor_map, watch_list_changes
from shelfpulse.plans.intake import report_rejections
from shelfpulse.sinks.files import write_csv_file
from shelfpulse.sources.selection import IS_WATCH_LIST, parse_watch_lists
from shelfpulse.sources.tables import get_table_path
from shelfpulse.workspace import checkpoint, stage

log = logging.getLogger(__name__)


def refresh_watch_lists(
    sheets: DataFrame, watch_lists: DataFrame, vendor_map: DataFrame, output_dir: str
) -> DataFrame:
    """Merge incoming watch lists into the current ones, and return the changes per product.

    Writes the refreshed ``watch_lists`` table and a report of rejected files to ``output_dir``.
    """
    sheets = stage(sheets)
    report_rejections(sheets, IS_WATCH_LIST, output_dir)
    merged_df = merge_watch_lists(watch_lists, parse_watch_lists(sheets))
    refreshed_df = stage(merged_df, get_table_path(output_dir, "watch_lists"))
    log.info("wrote the refreshed watch lists to %s", output_dir)
    return watch_list_changes(watch_lists, refreshed_df, vendor_map)


def refresh_vendor_map(
    files: DataFrame,
    watch_lists: DataFrame,
    vendor_map: DataFrame,
    path: str,
    keep_names: bool = True,
) -> DataFrame:
    """Add vendor codes from file names to the map, and write it as one CSV file sorted by code.

    The existing map is fully read before writing, so ``path`` can safely be its source file.
    """
    refreshed_df = checkpoint(
        refreshed_vendor_map(files, watch_lists, vendor_map, keep_names)
    )
    write_csv_file(refreshed_df.drop("is_new"), path, "vendor_code")
    log.info("wrote the vendor map to %s", path)
    return refreshed_df


def publish_calendar(sales: DataFrame, path: str) -> DataFrame:
    """Write the default fiscal calendar, covering all sales dates, as one CSV file."""
    calendar = checkpoint(build_default_calendar(sales))
    write_csv_file(calendar, path, "calendar_date")
    log.info("wrote the fiscal calendar to %s", path)
    return calendar
