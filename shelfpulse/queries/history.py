"""Queries for the metric history and the week-over-week changes derived from it."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.metrics import ARCHIVED_METRICS, CRITICAL_METRICS, WEEK_COLUMNS
from shelfpulse.operators import episodes, history
from shelfpulse.operators.calendars import add_week_start
from shelfpulse.plans.audits import audit_history
from shelfpulse.queries import inputs
from shelfpulse.queries import shared_sql as sql
from shelfpulse.sinks.history import (
    append_history,
    fitting_buckets,
    read_history,
    write_compacted,
)
from shelfpulse.sources.tables import read_table
from shelfpulse.streaming.alerts import maintain_alerts
from shelfpulse.streaming.batches import backfill
from shelfpulse.streaming.history import upsert_history
from shelfpulse.workspace import make_unique_path

log = logging.getLogger(__name__)

_KEY = "asin, week_year, week_number, metric_name"
_IS_LATEST = f"""row_number() OVER (PARTITION BY {_KEY} ORDER BY processed_timestamp DESC,
    source_file DESC, metric_value DESC, vendor_code DESC NULLS LAST) = 1"""
_LATEST_HISTORY = f"(SELECT *, {sql.WEEK_START} AS week_start FROM metric_history QUALIFY {_IS_LATEST})"
_CRITICAL_NAMES = tuple(metric.name for metric in CRITICAL_METRICS)
_ARCHIVED_NAMES = tuple(metric.name for metric in ARCHIVED_METRICS)


def _read_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_history")


def _build_bucketed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    history_df = _read_metric_history(spark, data_dir)
    path = make_unique_path(spark, "bucketed")
    write_compacted(history_df, path, fitting_buckets(history_df))
    return read_history(spark, path)


def _compute_weekly_changes(products: DataFrame, history_df: DataFrame) -> DataFrame:
    changes = history.add_calendar_changes(add_week_start(products), history_df)
    return changes.selectExpr(
        "row_id",
        "asin",
        *WEEK_COLUMNS,
        *(metric.change() for metric in CRITICAL_METRICS),
    )


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the weekly table to a stored copy of the history, and return the result."""
    path = make_unique_path(spark, "history")
    append_history(_read_metric_history(spark, data_dir), path)
    batch = history.build_history_rows(read_table(spark, data_dir, "weekly_metrics"))
    log.info("archived %d metric values", append_history(batch, path))
    return read_history(spark, path)


HISTORY_APPEND_SQL = f"""
SELECT * FROM metric_history
UNION ALL
SELECT * FROM (
    SELECT asin, vendor_code, week_number, week_year,
        unnest([{sql.format_each("'{}'", _ARCHIVED_NAMES)}]) AS metric_name,
        unnest([{sql.format_each("{}", _ARCHIVED_NAMES)}]) AS metric_value, loaded_at, source_file
    FROM {sql.PRODUCT_WEEKS})
WHERE metric_value IS NOT NULL"""


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history to the latest value per key, write it to a new path and read it back."""
    return write_compacted(
        _read_metric_history(spark, data_dir), make_unique_path(spark, "compacted")
    )


HISTORY_COMPACTION_SQL = f"""
SELECT {_KEY}, metric_value, vendor_code, processed_timestamp, source_file,
    count(*) OVER (PARTITION BY {_KEY}) AS write_count,
    count(DISTINCT metric_value) OVER (PARTITION BY {_KEY}) > 1 AS was_restated
FROM metric_history QUALIFY {_IS_LATEST}"""


def previous_week_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the previous week's history values for each product and week in the weekly table."""
    products = inputs.read_product_weeks(spark, data_dir)
    return history.get_previous_week_values(
        products, _read_metric_history(spark, data_dir)
    )


PREVIOUS_WEEK_VALUES_SQL = f"""
SELECT DISTINCT w.asin, w.week_year, w.week_number, metric_name, metric_value AS previous_value,
    processed_timestamp AS written_at
FROM {sql.PRODUCT_WEEKS} w JOIN {_LATEST_HISTORY} h ON h.asin = w.asin AND h.week_start = w.week_start - 7
WHERE metric_name IN {_CRITICAL_NAMES}"""


def wow_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes from the prior calendar week in the weekly table, falling back to history."""
    return _compute_weekly_changes(
        inputs.read_product_weeks(spark, data_dir),
        _read_metric_history(spark, data_dir),
    )


_ARCHIVED_VALUE = "max(metric_value) FILTER (metric_name = '{0}') AS {0}"
_EXACT_CHANGE = sql.change("w.{0}", "coalesce(b.{0}, h.{0})") + " AS {1}"
WOW_FROM_HISTORY_SQL = f"""
SELECT w.row_id, w.asin, w.week_year, w.week_number,
    {sql.format_each(_EXACT_CHANGE, sql.CRITICAL_COLUMNS, sql.CHANGE_COLUMNS)}
FROM {sql.PRODUCT_WEEKS} w
LEFT JOIN (
    SELECT * FROM {sql.PRODUCT_WEEKS}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY asin, week_start)
) b ON b.asin = w.asin AND b.week_start = w.week_start - 7
LEFT JOIN (
    SELECT asin, week_start, {sql.format_each(_ARCHIVED_VALUE, _CRITICAL_NAMES)}
    FROM {_LATEST_HISTORY} GROUP BY ALL
) h ON h.asin = w.asin AND h.week_start = w.week_start - 7"""


def bucketed_previous_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and bucket the history by product, then look up the previous week's values in it."""
    products = inputs.read_product_weeks(spark, data_dir)
    return history.get_previous_week_values(
        products, _build_bucketed_history(spark, data_dir)
    )


BUCKETED_PREVIOUS_VALUES_SQL = PREVIOUS_WEEK_VALUES_SQL


def bucketed_weekly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and bucket the history by product, then compute weekly changes against it."""
    products = inputs.read_product_weeks(spark, data_dir)
    return _compute_weekly_changes(products, _build_bucketed_history(spark, data_dir))


BUCKETED_WEEKLY_CHANGES_SQL = WOW_FROM_HISTORY_SQL


def status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of red or amber weeks per product and rule, with their duration and outcome."""
    return episodes.find_status_episodes(_read_metric_history(spark, data_dir))


STATUS_EPISODES_SQL = f"""
WITH rules(measure, metric_name, red, amber, better) AS (VALUES
    ('net_ppm', 'Net_PPM', 0.05, 0.15, 1),
    ('ppm', 'PPM', 0, 0.10, 1),
    ('contribution_margin', 'Contribution_Margin', -0.10, 0.05, 1),
    ('fill_rate_sourceable', 'Fill_Rate_Sourceable', 0.70, 0.90, 1),
    ('soroos_pct', 'SoROOS_Pct', 0.20, 0.10, -1),
    ('revenue_wow', 'Ordered_Revenue', -0.20, -0.10, 1),
    ('units_wow', 'Ordered_Units', -0.20, -0.10, 1),
    ('glance_views_wow', 'Glance_Views', -0.25, -0.10, 1)),
standing AS (SELECT * FROM {_LATEST_HISTORY} WHERE week_start IS NOT NULL),
rated AS (
    SELECT w.asin, measure, w.week_start, better,
        round(if(measure LIKE '%wow', {sql.change("w.metric_value", "p.metric_value")},
            w.metric_value), 9) AS v,
        better * v < better * red AS is_red, better * v < better * amber AS is_bad
    FROM standing w JOIN rules USING (metric_name)
    LEFT JOIN standing p
        ON p.asin = w.asin AND p.metric_name = w.metric_name AND p.week_start = w.week_start - 7
    WHERE v IS NOT NULL),
bad AS (
    SELECT *, lag(week_start) OVER (PARTITION BY asin, measure ORDER BY week_start) AS before
    FROM rated WHERE is_bad),
runs AS (
    SELECT *, max(week_start) FILTER (before IS DISTINCT FROM week_start - 7)
        OVER (PARTITION BY asin, measure ORDER BY week_start) AS first_week
    FROM bad),
episodes AS (
    SELECT asin, measure, first_week, max(week_start) AS last_week, count(*)::INT AS week_count,
        count_if(is_red)::INT AS red_weeks, arg_min(v, better * v) AS worst_value
    FROM runs GROUP BY ALL)
SELECT e.*, CASE WHEN n.week_start IS NULL THEN 'open'
    WHEN n.week_start = last_week + 7 AND NOT n.is_bad THEN 'recovered' ELSE 'interrupted' END
    AS outcome
FROM episodes e
ASOF LEFT JOIN rated n ON n.asin = e.asin AND n.measure = e.measure AND last_week < n.week_start"""


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export's history coverage for weekly changes, and report uncovered products."""
    sheets = inputs.sheets(spark, data_dir)
    return audit_history(
        sheets,
        _read_metric_history(spark, data_dir),
        make_unique_path(spark, "coverage"),
    )


def stream_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed weekly table into the history, and return the latest value per key."""
    weekly = backfill(spark, data_dir, "weekly_metrics")
    return upsert_history(
        weekly,
        _read_metric_history(spark, data_dir),
        make_unique_path(spark, "standing"),
    )


STREAM_HISTORY_UPSERT_SQL = f"""
SELECT {_KEY}, metric_value, processed_timestamp, source_file
FROM ({HISTORY_APPEND_SQL}) QUALIFY {_IS_LATEST}"""


def stream_revenue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weekly table, and return the revenue-drop alerts that remain active."""
    return maintain_alerts(
        backfill(spark, data_dir, "weekly_metrics"), make_unique_path(spark, "alerts")
    )


STREAM_REVENUE_ALERTS_SQL = f"""
WITH standing AS (
    SELECT asin, week_start, first(ordered_revenue ORDER BY row_id DESC) AS revenue
    FROM {sql.PRODUCT_WEEKS} GROUP BY ALL)
SELECT w.asin, w.week_start, w.revenue AS ordered_revenue, p.revenue AS previous_revenue,
    {sql.change("w.revenue", "p.revenue")} AS revenue_wow,
    {sql.status("round(revenue_wow, 9)", -0.20, -0.10)} AS status
FROM standing w JOIN standing p ON p.asin = w.asin AND p.week_start = w.week_start - 7
WHERE status IN ('RED', 'AMBER')"""
