"""Drop zone audits. Each writes CSV reports to a new directory and returns the main report."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfpulse.frames import cached
from shelfpulse.functions.sql import text, texts
from shelfpulse.operators import (
    catalog,
    exports,
    headers,
    history,
    profiling,
    reconciliation,
)
from shelfpulse.plans.intake import warn_of_rejections
from shelfpulse.sinks.files import write_csv, write_csv_reports
from shelfpulse.sources.dropzone import EXPORT_FOLDER, HISTORICAL_FOLDER
from shelfpulse.sources.sheets import (
    IN_EXPORT_FOLDER,
    IS_EXPORT,
    IS_LOADABLE,
    get_rejected_files,
)
from shelfpulse.workspace import checkpoint, stage

log = logging.getLogger(__name__)

# Predicate for files whose headers must follow the export grammar.
HAS_METRIC_HEADERS = (
    f"format != 'json' AND folder IN ({texts((EXPORT_FOLDER, HISTORICAL_FOLDER))})"
)


def audit_quality(sheets: DataFrame, output_dir: str) -> DataFrame:
    """Profile every column of every export, and return the summary per file."""
    candidates = stage(sheets.filter(IN_EXPORT_FOLDER))
    profile = stage(profiling.profile_columns(candidates.filter(IS_EXPORT)))
    file_summary = profiling.summarize_file_quality(profile)
    _write_reports(
        output_dir,
        rejected_files=get_rejected_files(candidates, IS_EXPORT),
        columns=profile.filter("total_values > 0").drop("size_bytes"),
        files=file_summary,
        totals=profiling.summarize_overall_quality(profile),
        column_types=profiling.summarize_quality_by_type(profile),
    )
    return file_summary


def audit_overlap(
    sheets: DataFrame, watch_lists: DataFrame, output_dir: str
) -> DataFrame:
    """Reconcile every export with the watch lists, and return the match rates per file."""
    candidates = stage(sheets.filter(IN_EXPORT_FOLDER))
    products = exports.export_products(candidates.filter(IS_EXPORT))
    matches = stage(catalog.match_products(products, watch_lists))
    match_rates = checkpoint(catalog.overlap(matches, watch_lists))
    _write_reports(
        output_dir,
        rejected_files=get_rejected_files(candidates, IS_EXPORT),
        files=match_rates,
        totals=catalog.summarize_overlap(matches, watch_lists),
        recurring_orphans=catalog.recurring_orphans(matches),
    )
    return match_rates


def audit_headers(
    sheets: DataFrame, aliases: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Validate every header, and return the results per file and across ``ALL`` files."""
    with cached(sheets.filter(HAS_METRIC_HEADERS).drop("rows")) as candidates:
        audit = stage(headers.header_audit(candidates.filter(IS_LOADABLE), aliases))
        validation_results = checkpoint(
            headers.header_validation(headers.header_counts(audit))
        )
        _write_reports(
            output_dir,
            rejected_files=get_rejected_files(candidates, IS_LOADABLE),
            headers=audit,
            files=validation_results,
            failed_headers=headers.failed_headers(audit),
        )
    return validation_results


def headers_pass(validation_results: DataFrame) -> bool:
    """Return whether the drop zone as a whole passed ``audit_headers``."""
    return (
        validation_results.filter(f"file_path = {text(headers.ALL_FILES)}")
        .first()
        .passed
    )


def audit_totals(
    sheets: DataFrame,
    aliases: Mapping[str, str],
    watch_lists: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Reconcile each export's amounts from its totals row to the review, and return the result."""
    candidates = stage(
        exports.add_column_layout(sheets.filter(IN_EXPORT_FOLDER), aliases)
    )
    amounts = stage(
        reconciliation.reconcile_exports(candidates.filter(IS_EXPORT), watch_lists)
    )
    _write_reports(
        output_dir,
        rejected_files=get_rejected_files(candidates, IS_EXPORT),
        amounts=amounts,
    )
    return amounts


def audit_history(
    sheets: DataFrame, history_df: DataFrame, output_dir: str
) -> DataFrame:
    """Report each export's products without history, and return the coverage per file."""
    products = stage(exports.products_of_named_week(sheets.filter(IS_EXPORT)))
    matches = history.match_history(products, history_df)
    unmatched_count = write_csv(
        history.find_products_without_history(matches), f"{output_dir}/without_history"
    )
    log.info(
        "%d products lack history, listed in %s/without_history",
        unmatched_count,
        output_dir,
    )
    return history.compute_history_coverage(matches)


def _write_reports(output_dir: str, **reports: DataFrame) -> None:
    row_counts = write_csv_reports(output_dir, reports)
    log.info(
        "wrote to %s: %s",
        output_dir,
        ", ".join(f"{name} ({n})" for name, n in row_counts.items()),
    )
    warn_of_rejections(row_counts["rejected_files"], output_dir)
