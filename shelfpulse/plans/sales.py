"""Load mixed-format drop zone files into a single sales table."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfpulse.frames import has_column, observe_metrics, project, union_sources
from shelfpulse.functions.numbers import to_unit_count
from shelfpulse.metrics import REVENUE, UNITS, Metric
from shelfpulse.operators import daily, exports, feeds
from shelfpulse.plans.intake import write_manifest
from shelfpulse.sources.sheets import IS_DAILY_REPORT, IS_EXPORT, IS_FEED
from shelfpulse.sources.tables import SCHEMAS
from shelfpulse.sources.vocabulary import (
    DEFAULT_FEED_ALIASES,
    DEFAULT_METRIC_ALIASES,
    FeedAlias,
)
from shelfpulse.workspace import stage

log = logging.getLogger(__name__)

# Weekly metrics used as proxies for the sales table's cost and rebate columns.
COST = Metric("Cost_Price")
REBATES = Metric("Deal_GMS")


def conform_sales(df: DataFrame) -> DataFrame:
    """Conform to the nine-column sales schema. Missing or null text becomes '', and numbers 0."""

    def cast_expr(name: str, dtype: str) -> str:
        source = name if has_column(df, name) else "NULL"
        if dtype == "bigint":
            return to_unit_count(f"try_cast({source} AS DOUBLE)")
        default = {"string": "''", "double": "0D"}.get(dtype, "NULL")
        return f"coalesce(try_cast({source} AS {dtype}), {default})"

    return project(
        df,
        **{
            name: cast_expr(name, dtype) for name, dtype in SCHEMAS["raw_sales"].items()
        },
    )


def build_sales_lines(
    sheets: DataFrame,
    metric_aliases: Mapping[str, str] = DEFAULT_METRIC_ALIASES,
    feed_aliases: Sequence[FeedAlias] = DEFAULT_FEED_ALIASES,
) -> DataFrame:
    """Union feed, daily report and weekly export sales, keeping duplicates and restatements."""
    weekly = exports.unpivot_weeks(
        exports.add_column_layout(sheets.filter(IS_EXPORT), metric_aliases),
        (REVENUE, UNITS, COST, REBATES),
    )
    source_dfs = (
        feeds.normalize_feeds(sheets.filter(IS_FEED), feed_aliases),
        daily.compute_daily_totals(
            daily.unpivot_matrix(sheets.filter(IS_DAILY_REPORT))
        ).withColumnRenamed("report_date", "snapshot_date"),
        project(
            weekly,
            "file_path",
            "asin",
            REVENUE.column,
            UNITS.column,
            sku="coalesce(sku, asin)",
            product_title="coalesce(product_title, brand_name)",
            snapshot_date="week_start",
            ccogs=COST.column,
            promotional_rebates=REBATES.column,
        ),
    )
    return union_sources(
        *(
            conform_sales(df.withColumnRenamed("file_path", "source_file"))
            for df in source_dfs
        )
    )


def load_sales(
    sheets: DataFrame,
    output_dir: str,
    metric_aliases: Mapping[str, str] = DEFAULT_METRIC_ALIASES,
    feed_aliases: Sequence[FeedAlias] = DEFAULT_FEED_ALIASES,
) -> DataFrame:
    """Write ``sales`` and a ``manifest`` to a new directory, parsing each file once."""
    sheets = stage(sheets)
    sales_lines, observation = observe_metrics(
        build_sales_lines(sheets, metric_aliases, feed_aliases), rows="count(*)"
    )
    sales = stage(sales_lines, f"{output_dir}/sales")
    write_manifest(sheets, output_dir)
    log.info("loaded %d sales lines into %s/sales", observation.get["rows"], output_dir)
    return sales
