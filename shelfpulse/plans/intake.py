"""Report which files a scan ingested and which it rejected."""

import logging

from pyspark.sql import DataFrame

from shelfpulse.frames import observe_metrics
from shelfpulse.sinks.files import write_csv
from shelfpulse.sources.sheets import (
    IS_LOADABLE,
    manifest,
    get_rejected_files,
    explode_sheet_cells,
)
from shelfpulse.sources.workbooks import (
    open_workbooks,
    get_rejected_workbooks,
    explode_workbook_cells,
)
from shelfpulse.workspace import stage

log = logging.getLogger(__name__)


def write_manifest(sheets: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the scan's ``manifest``, logging file counts by status."""
    entries, observation = observe_metrics(
        manifest(sheets),
        processed="count_if(status IN ('loaded', 'empty'))",
        failed="count_if(status = 'failed')",
        unsupported="count_if(status = 'unsupported')",
    )
    manifest_df = stage(entries, f"{output_dir}/manifest")
    log.log(
        logging.WARNING if observation.get["failed"] else logging.INFO,
        "%(processed)d files processed, %(failed)d failed, %(unsupported)d unsupported",
        observation.get,
    )
    return manifest_df


def report_rejections(
    sheets: DataFrame, accept_condition: str, output_dir: str
) -> None:
    """List data files failing ``accept_condition`` in ``rejected_files``, and warn if any do."""
    warn_of_rejections(
        write_csv(
            get_rejected_files(sheets, accept_condition), f"{output_dir}/rejected_files"
        ),
        output_dir,
    )


def warn_of_rejections(rejected_count: int, output_dir: str) -> None:
    if rejected_count:
        log.warning(
            "rejected %d files, listed in %s/rejected_files", rejected_count, output_dir
        )


def archive_cells(sheets: DataFrame, output_dir: str) -> DataFrame:
    """Write every cell of the loadable sheets to ``cells``, and return the stored table."""
    return stage(explode_sheet_cells(sheets.filter(IS_LOADABLE)), f"{output_dir}/cells")


def scan_workbooks(
    files: DataFrame, output_dir: str, sheet: str | int | None = None
) -> DataFrame:
    """Return typed cells from all sheets, or from one selected by name or 1-based index.

    Invalid workbooks and those missing the requested sheet are listed in ``rejected_files``.
    """
    workbooks = stage(open_workbooks(files))
    rejected_count = write_csv(
        get_rejected_workbooks(workbooks, sheet), f"{output_dir}/rejected_files"
    )
    warn_of_rejections(rejected_count, output_dir)
    return explode_workbook_cells(workbooks, sheet)
