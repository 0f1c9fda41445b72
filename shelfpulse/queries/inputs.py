"""Input readers shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators.exports import add_column_layout
from shelfpulse.plans.transform import ReviewContext
from shelfpulse.sources import vocabulary
from shelfpulse.sources.sheets import IS_EXPORT, read_sheets
from shelfpulse.sources.tables import read_table


def read_product_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weekly table, excluding totals rows."""
    return read_table(spark, data_dir, "weekly_metrics").filter("asin IS NOT NULL")


def sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sheets(read_table(spark, data_dir, "drop_files"))


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets(spark, data_dir).filter(IS_EXPORT)


def read_exports_with_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_column_layout(exports(spark, data_dir), metric_aliases(spark, data_dir))


def metric_aliases(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return vocabulary.collect_metric_aliases(
        read_table(spark, data_dir, "metric_aliases")
    )


def feed_aliases(
    spark: SparkSession, data_dir: str
) -> tuple[vocabulary.FeedAlias, ...]:
    return vocabulary.collect_feed_aliases(read_table(spark, data_dir, "feed_aliases"))


def review_context(spark: SparkSession, data_dir: str) -> ReviewContext:
    return ReviewContext(
        watch_lists=read_table(spark, data_dir, "watch_lists"),
        vendor_map=read_table(spark, data_dir, "vendor_map"),
        history=read_table(spark, data_dir, "metric_history"),
        aliases=metric_aliases(spark, data_dir),
    )
