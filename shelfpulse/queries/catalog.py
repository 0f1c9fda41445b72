"""Queries for watch lists and their overlap with ingested products."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.metrics import WEEK_COLUMNS
from shelfpulse.operators import catalog
from shelfpulse.operators.exports import export_products
from shelfpulse.plans.audits import audit_overlap
from shelfpulse.plans.dimensions import refresh_watch_lists
from shelfpulse.plans.intake import report_rejections
from shelfpulse.queries import inputs
from shelfpulse.queries import shared_sql as sql
from shelfpulse.sources import selection
from shelfpulse.sources.sheets import read_sheets
from shelfpulse.sources.tables import read_table
from shelfpulse.workspace import make_unique_path, stage


def _read_watch_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_lists")


def _matches(spark: SparkSession, data_dir: str, watch_lists: DataFrame) -> DataFrame:
    return catalog.match_products(
        export_products(inputs.exports(spark, data_dir)), watch_lists
    )


def selection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the products from each raw watch-list file, and report rejected files."""
    sheets = read_sheets(read_table(spark, data_dir, "selection_files"))
    report_rejections(
        sheets, selection.IS_WATCH_LIST, make_unique_path(spark, "selection")
    )
    return selection.extract_watch_list_products(sheets)


def watch_list_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw watch-list files, and classify each product as added, reassigned or kept."""
    return refresh_watch_lists(
        read_sheets(read_table(spark, data_dir, "selection_files")),
        _read_watch_lists(spark, data_dir),
        read_table(spark, data_dir, "vendor_map"),
        make_unique_path(spark, "watch-lists"),
    )


def selection_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter weekly rows to watch-listed products, or keep all rows if the lists are empty."""
    weekly = read_table(spark, data_dir, "weekly_metrics")
    filtered_df = catalog.filter_listed_products(
        weekly, _read_watch_lists(spark, data_dir)
    )
    return filtered_df.selectExpr(
        "row_id",
        "asin",
        "vendor_code",
        *WEEK_COLUMNS,
        "ordered_revenue",
        "ordered_units",
    )


SELECTION_FILTER_SQL = f"""
SELECT row_id, asin, vendor_code, week_year, week_number, ordered_revenue, ordered_units
FROM weekly_metrics WHERE {sql.IS_LISTED}"""


def selection_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of all products on a watch list or in the product-level vendor map."""
    vendor_products = read_table(spark, data_dir, "vendor_products")
    return catalog.get_tracked_products(
        _read_watch_lists(spark, data_dir), vendor_products
    )


SELECTION_UNION_SQL = """
SELECT asin, min(source_file) AS first_list, count(DISTINCT source_file) AS list_count,
    count(v.asin) > 0 AS in_vendor_products
FROM watch_lists FULL JOIN vendor_products v USING (asin) WHERE asin <> '' GROUP BY 1"""


def catalog_cross_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product in the weekly data or watch lists as matched, orphaned or missing."""
    weekly = read_table(spark, data_dir, "weekly_metrics")
    return catalog.cross_reference(weekly, _read_watch_lists(spark, data_dir))


CATALOG_CROSS_REFERENCE_SQL = """
SELECT asin, CASE WHEN l.asin IS NULL THEN 'orphaned' WHEN w.asin IS NULL THEN 'missing'
    ELSE 'matched' END AS status
FROM (SELECT DISTINCT asin FROM weekly_metrics) w
FULL JOIN (SELECT DISTINCT asin FROM watch_lists) l USING (asin) WHERE asin <> ''"""


def catalog_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watch-list match rates per export, and publish them with totals and top orphans."""
    sheets = inputs.sheets(spark, data_dir)
    return audit_overlap(
        sheets, _read_watch_lists(spark, data_dir), make_unique_path(spark, "overlap")
    )


def overlap_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize watch-list coverage across all exports in a single row."""
    watch_lists = _read_watch_lists(spark, data_dir)
    return catalog.summarize_overlap(
        stage(_matches(spark, data_dir, watch_lists)), watch_lists
    )


def unmatched_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 unlisted and first 20 missing watch-listed products per export."""
    watch_lists = _read_watch_lists(spark, data_dir)
    return catalog.sample_unmatched_products(
        stage(_matches(spark, data_dir, watch_lists)), watch_lists
    )


def recurring_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 unlisted products that appear in the most exports."""
    return catalog.recurring_orphans(
        _matches(spark, data_dir, _read_watch_lists(spark, data_dir))
    )
