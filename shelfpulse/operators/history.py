"""The metric history: an append-only log with one row per product, week, metric and write.

Reruns and restatements append rows and never update existing ones. The current value for a
product, week and metric is its latest write.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.frames import aggregate, with_columns, project, stack, union_sources
from shelfpulse.functions import dates
from shelfpulse.functions.arithmetic import relative_change
from shelfpulse.functions.sql import comma_join, text, texts
from shelfpulse.metrics import (
    ARCHIVED_METRICS,
    CRITICAL_METRICS,
    WEEK_COLUMNS,
    Metric,
    get_available_metrics,
)
from shelfpulse.operators.calendars import add_week_start
from shelfpulse.sizing import get_bucket_count, is_small_input, join_lookup
from shelfpulse.sources.tables import SCHEMAS

HISTORY_KEY = ("asin", *WEEK_COLUMNS, "metric_name")
# Sort key for writes: the maximum is the latest.
RECENCY_COLUMNS = ("processed_timestamp", "source_file", "metric_value")


def build_history_rows(weekly: DataFrame, written_at: str = "loaded_at") -> DataFrame:
    """Unpivot the non-null archived metrics of product rows into the history schema."""
    products = weekly.filter("asin IS NOT NULL")
    values = stack(
        with_columns(products, processed_timestamp=written_at),
        ("asin", "vendor_code", *WEEK_COLUMNS, "processed_timestamp", "source_file"),
        (
            {
                "metric_name": text(metric.name),
                "metric_value": f"double({metric.column})",
            }
            for metric in get_available_metrics(weekly, ARCHIVED_METRICS)
        ),
    )
    return values.filter("metric_value IS NOT NULL").selectExpr(
        *SCHEMAS["metric_history"]
    )


def standing_values(history: DataFrame) -> DataFrame:
    """Return the latest write for each product, week and metric."""
    latest = aggregate(
        history, HISTORY_KEY, write=f"max(struct({comma_join(RECENCY_COLUMNS)}))"
    )
    return latest.selectExpr(
        *HISTORY_KEY,
        "write.metric_value",
        "write.processed_timestamp",
        "write.source_file",
    )


def compact_history(history: DataFrame) -> DataFrame:
    """Return the latest value per history key with its vendor, write count and restatement flag."""
    compacted = aggregate(
        history,
        HISTORY_KEY,
        write=f"max(struct({comma_join(RECENCY_COLUMNS)}, vendor_code))",
        write_count="count(*)",
        was_restated="min(metric_value) < max(metric_value)",
    )
    write_fields = ("metric_value", "vendor_code", "processed_timestamp", "source_file")
    return compacted.selectExpr(
        *HISTORY_KEY,
        *(f"write.{c}" for c in write_fields),
        "write_count",
        "was_restated",
    )


def align_previous_week_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Label each history row with the ``week_start`` of the *following* week.

    A large history is first filtered to the weeks immediately preceding those in ``batch``. The
    calendar bounds how many weeks are collected, and passing them as literals enables partition
    pruning. A history bucketed by product is also filtered to the batch's product-weeks without
    being shuffled.
    """
    num_buckets = get_bucket_count(history, "asin")
    if num_buckets or not is_small_input(history):
        week_starts = (
            batch.filter("week_start IS NOT NULL").selectExpr("week_start").distinct()
        )
        previous_weeks = project(
            week_starts, **dates.iso_week_columns("date_sub(week_start, 7)")
        ).collect()
        partition_filters = {
            "week_year": {year for year, _ in previous_weeks},
            "week_number": {week for _, week in previous_weeks},
            "100L * week_year + week_number": {
                100 * year + week for year, week in previous_weeks
            },
        }
        for column, values in partition_filters.items():
            history = history.filter(
                f"{column} IN ({comma_join(sorted(values)) or 'NULL'})"
            )
    next_week_start = f"date_add({dates.week_start(*WEEK_COLUMNS)}, 7)"
    aligned = (
        with_columns(history, week_start=next_week_start)
        .filter("week_start IS NOT NULL")
        .drop(*WEEK_COLUMNS)
    )
    return (
        _filter_history_to_batch(aligned, batch, num_buckets)
        if num_buckets
        else aligned
    )


def get_previous_week_values(
    weekly: DataFrame, history: DataFrame, metrics: Sequence[Metric] = CRITICAL_METRICS
) -> DataFrame:
    """Return the previous week's latest values for each product and week in a batch."""
    batch = add_week_start(weekly)
    latest = _get_latest_previous_week_values(history, batch, metrics)
    if not get_bucket_count(history, "asin"):
        batch_keys = batch.selectExpr("asin", "week_start").distinct()
        latest = latest.join(batch_keys, ["asin", "week_start"], "left_semi")
    return project(
        latest,
        "asin",
        **dates.iso_week_columns("week_start"),
        metric_name="metric_name",
        previous_value="write.metric_value",
        written_at="write.processed_timestamp",
    )


def add_calendar_changes(
    batch: DataFrame,
    history: DataFrame,
    metrics: Sequence[Metric] = CRITICAL_METRICS,
    row_id: str | None = "row_id",
) -> DataFrame:
    """Add previous values and ``_wow`` changes relative to the previous calendar week.

    Previous values come from that week's latest row in the batch, by ``row_id``, falling back to
    the history. Missing weeks are never forward-filled. ``batch`` must have ``week_start``; pass
    ``None`` for ``row_id`` if it has one row per product and week.
    """
    metrics = get_available_metrics(batch, metrics)
    join_keys = ("asin", "week_start")
    batch_values = project(
        batch.filter("week_start IS NOT NULL"),
        "asin",
        *(metric.column for metric in metrics),
        week_start="date_add(week_start, 7)",
        recency=row_id or "0",
    )
    history_values = project(
        _get_latest_previous_week_values(history, batch, metrics),
        *join_keys,
        "metric_name",
        "write.metric_value",
    )
    previous_values = aggregate(
        union_sources(batch_values, history_values),
        join_keys,
        **{
            metric.previous: (
                f"coalesce(max_by({metric.column}, recency), "
                f"max(if(metric_name = {text(metric.name)}, metric_value, NULL)))"
            )
            for metric in metrics
        },
    )
    joined = (
        join_lookup(batch, previous_values, join_keys)
        if row_id
        else batch.join(previous_values, list(join_keys), "left")
    )
    return with_columns(
        joined, **{m.change(): relative_change(m.column, m.previous) for m in metrics}
    )


def match_history(file_products: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``has_history``: whether the product has any write for the week before ``week_start``."""
    join_keys = ("asin", "week_start")
    history_keys = (
        align_previous_week_history(history, file_products)
        .selectExpr(*join_keys)
        .distinct()
    )
    joined = join_lookup(
        file_products, with_columns(history_keys, has_history="true"), join_keys
    )
    return with_columns(joined, has_history="has_history IS NOT NULL")


def compute_history_coverage(matches: DataFrame) -> DataFrame:
    """Count products with and without previous-week history per file, and flag its WoW sources."""
    counts = aggregate(
        matches,
        ("file_path", "week_start", "has_embedded_wow"),
        products="count(asin)",
        known="count_if(has_history)",
    )
    return project(
        counts,
        "file_path",
        **dates.iso_week_columns("week_start"),
        total_asins="products",
        asins_with_history="known",
        first_week_asins="products - known",
        historical_available="known > 0",
        has_embedded_wow="has_embedded_wow",
    )


def find_products_without_history(matches: DataFrame) -> DataFrame:
    unmatched = matches.filter("asin IS NOT NULL AND NOT has_history")
    return unmatched.selectExpr("file_path", "week_start", "asin")


def _filter_history_to_batch(
    history: DataFrame, batch: DataFrame, num_buckets: int
) -> DataFrame:
    """Filter a bucketed history to rows whose product and ``week_start`` occur in the batch.

    Spark avoids shuffling a join side only if it is partitioned by all join keys and has at least
    as many partitions as the other side. The batch is therefore aggregated to one row per product,
    with an array of its weeks, and repartitioned to match the history's buckets.
    """
    batch_weeks = aggregate(batch, ["asin"], weeks="collect_set(week_start)").toDF(
        "_asin", "_weeks"
    )
    join_condition = F.expr("asin = _asin AND array_contains(_weeks, week_start)")
    return history.join(
        batch_weeks.repartition(num_buckets, "_asin"), join_condition, "left_semi"
    )


def _get_latest_previous_week_values(
    history: DataFrame, batch: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    filtered_history = history.filter(
        f"metric_name IN ({texts(metric.name for metric in metrics)})"
    )
    return aggregate(
        align_previous_week_history(filtered_history, batch),
        ("asin", "week_start", "metric_name"),
        write=f"max(struct({comma_join(RECENCY_COLUMNS)}))",
    )
