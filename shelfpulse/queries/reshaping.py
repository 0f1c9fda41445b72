"""Queries that reshape raw exports, feeds and daily reports into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.metrics import REVIEW_METRICS, Metric
from shelfpulse.operators import daily, exports, feeds
from shelfpulse.operators.profitability import fiscal_week_metrics
from shelfpulse.plans import sales
from shelfpulse.queries import inputs
from shelfpulse.sources.sheets import IS_DAILY_REPORT, IS_FEED
from shelfpulse.sources.tables import read_table
from shelfpulse.workspace import make_unique_path

_RECEIPT_METRICS = (Metric("Net_Receipts_Revenue"), Metric("Net_Receipts_Units"))


def _read_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.sheets(spark, data_dir).filter(IS_FEED)


def _read_daily_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.unpivot_matrix(inputs.sheets(spark, data_dir).filter(IS_DAILY_REPORT))


def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text and parsed numeric value of every metric cell in the exports."""
    return exports.extract_metric_cells(inputs.exports(spark, data_dir))


def percent_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize percent cells to fractions, accepting % signs, percentage points or fractions."""
    return exports.normalize_percent_cells(
        exports.add_column_layout(inputs.exports(spark, data_dir), aliases={})
    )


def unpivot_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide exports of any layout into one typed row per product line and week."""
    metrics = (*REVIEW_METRICS, sales.COST, sales.REBATES, *_RECEIPT_METRICS)
    weekly_df = exports.unpivot_weeks(
        inputs.read_exports_with_layout(spark, data_dir), metrics
    )
    return weekly_df.drop("modified_at")


def select_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's highest week in long format, including unknown metrics."""
    return exports.select_week(inputs.read_exports_with_layout(spark, data_dir))


def canonical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feed's headers to the canonical sales columns."""
    return feeds.match_columns(
        _read_feeds(spark, data_dir), inputs.feed_aliases(spark, data_dir)
    )


def snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each feed row's snapshot date from its date column, file name or file arrival time."""
    dated_df = feeds.extract_dated_rows(_read_feeds(spark, data_dir))
    return dated_df.selectExpr("file_path", "row_no", "snapshot_date", "date_source")


def normalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize product-level CSV and JSON feeds to the common sales schema."""
    return feeds.normalize_feeds(
        _read_feeds(spark, data_dir), inputs.feed_aliases(spark, data_dir)
    )


def daily_report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the day-by-day matrix of every daily order report."""
    return _read_daily_matrix(spark, data_dir).drop("modified_at")


def normalize_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, unit and cost totals per daily report and day, without double counting."""
    return daily.compute_daily_totals(_read_daily_matrix(spark, data_dir))


def daily_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily revenue series per vendor and merchant type, against the previous year."""
    return daily.compute_year_over_year(_read_daily_matrix(spark, data_dir))


def dropzone_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole drop zone into one sales table with lineage, and write its manifest."""
    return sales.load_sales(
        inputs.sheets(spark, data_dir),
        make_unique_path(spark, "sales"),
        inputs.metric_aliases(spark, data_dir),
        inputs.feed_aliases(spark, data_dir),
    )


def dropzone_profitability(
    spark: SparkSession, data_dir: str, listed_only: bool = False
) -> DataFrame:
    """Compute margins and moving averages per product and fiscal week from the raw files."""
    return fiscal_week_metrics(
        dropzone_to_sales(spark, data_dir),
        read_table(spark, data_dir, "retail_calendar"),
        read_table(spark, data_dir, "watch_lists") if listed_only else None,
    )
