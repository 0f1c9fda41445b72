"""Command line: ``python -m shelfpulse <job> ...``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfpulse import storage
from shelfpulse.frames import MissingColumns
from shelfpulse.functions.records import DELIMITERS, ENCODINGS
from shelfpulse.metrics import extend_review_metrics
from shelfpulse.operators import profitability
from shelfpulse.operators.episodes import find_status_episodes
from shelfpulse.plans import audits, dimensions, intake
from shelfpulse.plans.review import ReviewScope, run_review
from shelfpulse.plans.sales import load_sales
from shelfpulse.plans.transform import ReviewContext
from shelfpulse.plans.workbooks import deliver_workbooks
from shelfpulse.rules import Rules
from shelfpulse.session import build_session
from shelfpulse.sinks.files import write_tables
from shelfpulse.sinks.history import (
    create_history,
    fitting_buckets,
    read_history,
    write_compacted,
)
from shelfpulse.sources import dropzone, selection
from shelfpulse.sources.folders import list_folder, read_folder
from shelfpulse.sources.sheets import filter_export_folder, read_sheets
from shelfpulse.sources.tables import conform_to_schema, empty_table
from shelfpulse.sources.vocabulary import DEFAULT_METRIC_ALIASES
from shelfpulse.sources.workbooks import read_all_formats
from shelfpulse.streaming.batches import watch_folder
from shelfpulse.streaming.review import IncrementalReview
from shelfpulse.workspace import make_unique_path, stage

log = logging.getLogger("shelfpulse")


class Run:
    """The inputs that a command line names. Settings are checked before Spark starts."""

    def __init__(self, options: argparse.Namespace) -> None:
        self.options = options
        settings = (
            json.loads(Path(options.settings).read_text("utf-8"))
            if options.settings
            else {}
        )
        self.rules = Rules.from_settings(settings)
        self.aliases = DEFAULT_METRIC_ALIASES | settings.get("metric_aliases", {})
        self.metrics = extend_review_metrics(self.aliases.values())
        dialect = {"delimiter": options.delimiter, "encoding": options.encoding}
        self.read = partial(read_sheets, **dialect)
        self._read_lookup = read_sheets
        if options.read_workbooks or options.sheet is not None:
            self.read = partial(read_all_formats, sheet=options.sheet, **dialect)
            self._read_lookup = read_all_formats

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(self.options.master)

    @cached_property
    def folder(self) -> str:
        """A new folder for this run's outputs."""
        return make_unique_path(self.spark, self.options.job, self.options.output)

    @cached_property
    def files(self) -> DataFrame:
        return read_folder(self.spark, self.options.drop_zone)

    @cached_property
    def export_sheets(self) -> DataFrame:
        return self.read(filter_export_folder(self.files))

    @cached_property
    def watch_lists(self) -> DataFrame:
        if not self.options.watch_lists:
            return empty_table(self.spark, "watch_lists")
        sheets = self._read_lookup(read_folder(self.spark, self.options.watch_lists))
        folder = make_unique_path(self.spark, "selection")
        intake.report_rejections(sheets, selection.IS_WATCH_LIST, folder)
        return stage(selection.parse_watch_lists(sheets))

    def vendor_lines(self, path: str | None) -> DataFrame:
        files = (
            read_folder(self.spark, path)
            if path
            else empty_table(self.spark, "drop_files")
        )
        return stage(selection.parse_vendor_map(self._read_lookup(files)))

    def review_context(self, history: DataFrame) -> ReviewContext:
        lines = self.vendor_lines(self.options.vendor_map)
        products = conform_to_schema(lines, "vendor_products").filter(
            "asin IS NOT NULL"
        )
        return ReviewContext(
            watch_lists=self.watch_lists,
            vendor_map=conform_to_schema(lines, "vendor_map"),
            history=history,
            aliases=self.aliases,
            rules=self.rules,
            vendor_products=None if products.isEmpty() else products,
            metrics=self.metrics,
        )


def review(run: Run) -> bool:
    """Review the newest export, a named one or all, and archive the figures."""
    options = run.options
    history = options.history or f"{options.output}/history"
    if not (options.no_archive or storage.exists(run.spark, history)):
        cores = run.spark.sparkContext.defaultParallelism
        create_history(run.spark, history, options.buckets or cores)
    finished = run_review(
        run.files,
        run.review_context(read_history(run.spark, history)),
        options.output,
        None if options.no_archive else history,
        ReviewScope(
            options.file, not options.all, options.vendor, options.week, options.only
        ),
        run.read,
    )
    if options.write_workbooks:
        folder = make_unique_path(run.spark, "workbooks", finished.reports.folder)
        deliver_workbooks(finished, folder, run.metrics)
        log.info("wrote workbooks to %s", folder)
    return bool(finished.weeks)


def catch_up(run: Run) -> bool:
    """Bring a standing review up to date with the exports that are new or were replaced."""
    options, spark = run.options, run.spark
    history = empty_table(spark, "metric_history")
    if options.history:
        history = read_history(spark, options.history)
    standing = IncrementalReview(
        run.review_context(history),
        options.output,
        f"{options.output}/history",
        run.read,
    )
    journal = f"{options.output}/deliveries"
    standing.catch_up(
        watch_folder(spark, options.drop_zone, journal, options.files_per_batch)
    )
    return True


def profit(run: Run) -> bool:
    """Load the drop zone as sales and write profit by snapshot and by fiscal week."""
    path = run.options.calendar
    calendar = selection.read_calendar(run.spark, path) if path else None
    listed = run.watch_lists if run.options.listed_only else None
    sales = load_sales(run.read(run.files), run.folder, run.aliases)
    if calendar is None:
        dimensions.publish_calendar(sales, f"{run.folder}/calendar.csv")
    write_tables(
        run.folder,
        by_snapshot=profitability.compute_profit_by_snapshot(sales, listed),
        by_fiscal_week=profitability.compute_profit_by_fiscal_week(
            sales, calendar, listed
        ),
        fiscal_week_metrics=profitability.fiscal_week_metrics(sales, calendar, listed),
    )
    return True


def inventory(run: Run) -> bool:
    """List the data files with their size, date and vendor, without opening any."""
    listing = list_folder(run.spark, run.options.drop_zone)
    tables = {
        "files": dropzone.inventory(listing),
        "weeks": dropzone.infer_reporting_weeks(listing),
    }
    write_tables(run.folder, **tables)
    return True


def scan(run: Run) -> bool:
    """Account for every file, and archive every cell as it was delivered."""
    sheets = stage(run.read(run.files))
    intake.write_manifest(sheets, run.folder)
    intake.archive_cells(sheets, run.folder)
    return True


def scan_workbooks(run: Run) -> bool:
    """Write the typed cells of all workbooks, from all sheets or a chosen one."""
    books = dropzone.add_file_metadata(run.files).filter("format = 'workbook'")
    write_tables(
        run.folder, cells=intake.scan_workbooks(books, run.folder, run.options.sheet)
    )
    return True


def audit_quality(run: Run) -> bool:
    """Profile every export for missing cells and weak critical columns."""
    audits.audit_quality(run.export_sheets, run.folder)
    return True


def audit_overlap(run: Run) -> bool:
    """Reconcile the products of every export with the watch lists."""
    audits.audit_overlap(run.export_sheets, run.watch_lists, run.folder)
    return True


def audit_totals(run: Run) -> bool:
    """Trace every export's revenue, units and views from its totals line to the review."""
    audits.audit_totals(run.export_sheets, run.aliases, run.watch_lists, run.folder)
    return True


def audit_headers(run: Run) -> bool:
    """Fail unless 95% of all headers decode and every critical metric occurs."""
    return audits.headers_pass(
        audits.audit_headers(run.read(run.files), run.aliases, run.folder)
    )


def refresh_vendors(run: Run) -> bool:
    """Add the vendor codes in file names to the vendor map, a CSV file at --output."""
    options = run.options
    existing = options.output if storage.exists(run.spark, options.output) else None
    replaced = run.vendor_lines(existing)
    if not replaced.filter("asin IS NOT NULL").isEmpty():
        raise FileExistsError(
            f"{options.output} assigns products, which a refresh would drop"
        )
    lines = run.vendor_lines(options.vendor_map) if options.vendor_map else replaced
    dimensions.refresh_vendor_map(
        run.files,
        run.watch_lists,
        lines,
        options.output,
        keep_names=not options.discard_names,
    )
    return True


def compact_history(run: Run) -> bool:
    """Write the standing values of a history to a new folder, bucketed by product."""
    history = read_history(run.spark, run.options.history)
    write_compacted(
        history, run.options.output, run.options.buckets or fitting_buckets(history)
    )
    return True


def episodes(run: Run) -> bool:
    """Find how long each product of a history stayed red or amber, and whether it recovered."""
    history = read_history(run.spark, run.options.history)
    write_tables(run.folder, episodes=find_status_episodes(history, run.rules))
    return True


def positive(value: str) -> int:
    if int(value) < 1:
        raise ValueError(value)
    return int(value)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfpulse", description="Vendor analytics on Spark."
    )
    jobs = parser.add_subparsers(dest="job", required=True)

    def job(
        action: Callable[[Run], bool], reads_files: bool = True
    ) -> Callable[..., object]:
        name = action.__name__.replace("_", "-")
        summary = action.__doc__
        command = jobs.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        command.set_defaults(
            action=action,
            read_workbooks=False,
            sheet=None,
            delimiter=None,
            encoding=None,
        )
        option = command.add_argument
        option("--output", "-o", required=True, help="where results are written")
        option(
            "--settings", help="JSON file with thresholds, weights and metric aliases"
        )
        option("--master", help="Spark master; by default spark-submit decides")
        if reads_files:
            option("drop_zone", help="folder of deliveries")
            option("--watch-lists", help="folder of watch-list files")
            option(
                "--vendor-map",
                help="file with vendor_code, vendor_name and optionally ASIN",
            )
            option(
                "--read-workbooks",
                action="store_true",
                help="decode .xlsx deliveries too",
            )
            option(
                "--delimiter",
                choices=DELIMITERS,
                help="of CSV deliveries (default: detected)",
            )
            option(
                "--encoding",
                choices=ENCODINGS,
                help="of CSV deliveries (default: detected)",
            )
            choose = command.add_mutually_exclusive_group().add_argument
            choose(
                "--sheet",
                help="read this sheet of workbooks (default: the first with ASIN)",
            )
            choose(
                "--sheet-no",
                dest="sheet",
                type=positive,
                help="the same by its place, from 1",
            )
        return option

    option = job(review)
    option(
        "--file", "-f", help="review this file, given by its path below the drop zone"
    )
    option(
        "--all", action="store_true", help="review all exports instead of the newest"
    )
    option("--vendor", "-v", help="publish only this vendor's reports")
    option("--week", "-w", type=int, help="publish only this week number")
    option(
        "--only",
        choices=("vendor", "portfolio"),
        help="publish only this kind of report",
    )
    option("--history", help="the history table (default: <output>/history)")
    option(
        "--buckets",
        type=positive,
        help="of a history that is new (default: one a core)",
    )
    option("--no-archive", action="store_true", help="do not append to the history")
    option(
        "--write-workbooks",
        action="store_true",
        help="also deliver reports as workbooks",
    )

    option = job(catch_up)
    option("--history", help="an earlier history to compare with; it is only read")
    option(
        "--files-per-batch", type=int, help="take in this many journal files at a time"
    )

    option = job(profit)
    option("--calendar", help="fiscal calendar as CSV (default: years from 1 February)")
    option("--listed-only", action="store_true", help="keep only watch-listed products")

    for intake_job in (inventory, scan, scan_workbooks):
        job(intake_job)
    for audit in (audit_quality, audit_overlap, audit_totals, audit_headers):
        job(audit)
    job(refresh_vendors)(
        "--discard-names", action="store_true", help="name vendors by their code"
    )
    job(episodes, reads_files=False)("history", help="the history table to read")

    option = job(compact_history, reads_files=False)
    option("history", help="the history table to compact")
    option(
        "--buckets",
        type=positive,
        help="of the new history (default: as its weeks need)",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a job. Returns 0, 1 if its check failed or it had nothing to do, or 2 for bad input."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        run = Run(options)
    except (OSError, ValueError) as error:
        log.error("bad settings: %s", error)
        return 2
    try:
        return 0 if options.action(run) else 1
    except (FileExistsError, FileNotFoundError, MissingColumns) as error:
        log.error("%s", error)
        return 2
