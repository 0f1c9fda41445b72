"""Incrementally maintain a table of the latest weekly metric values.

The table is stored in wide format: each row holds the current values for a product and week that
share a timestamp and source file. Usually all metrics share them, so a merge processes a ninth as
many rows as in long format, without repeating the timestamp and source. Each week is bucketed by
product, so a late row rewrites one bucket rather than the whole week.
"""

from pyspark.sql import DataFrame

from shelfpulse.frames import aggregate, project, stack, union_sources
from shelfpulse.functions.sql import comma_join, text, texts
from shelfpulse.metrics import ARCHIVED_METRICS, WEEK_COLUMNS
from shelfpulse.operators.history import standing_values
from shelfpulse.operators.series import window
from shelfpulse.sinks.editions import PERIOD, Editions
from shelfpulse.sinks.keyed import KeyedTable
from shelfpulse.sinks.reports import WEEK_LABEL, label_weeks
from shelfpulse.sizing import repartition_by_keys
from shelfpulse.streaming.batches import process_available
from shelfpulse.workspace import stage

# Tables for the metrics updated by weekly rows, and for any other metrics in the initial history.
STANDING = "standing_values"
OTHERS = "other_values"
_PRODUCT_WEEK_KEYS = ("asin", *WEEK_COLUMNS)
_VERSION_COLUMNS = ("processed_timestamp", "source_file")
_WRITE_KEYS = (*_PRODUCT_WEEK_KEYS, *_VERSION_COLUMNS)
_METRIC_COLUMNS = tuple(metric.column for metric in ARCHIVED_METRICS)


def upsert_history(
    weekly_stream: DataFrame, initial_history: DataFrame, folder: str
) -> DataFrame:
    """Upsert a stream of weekly rows into the table at ``folder`` and return it in long format.

    The first run seeds the table from ``initial_history``. The latest write wins and nulls never
    overwrite values, so the upsert is idempotent and independent of row order.
    """
    store = Editions(weekly_stream.sparkSession, folder)
    current_table = KeyedTable(store, STANDING, "asin", segment=WEEK_LABEL)
    if not current_table.exists:
        other_metrics = initial_history.filter(
            f"metric_name NOT IN ({texts(m.name for m in ARCHIVED_METRICS)})"
        )
        archived_metrics = current_table.dealt(
            stage(_keep_latest_writes(_history_to_writes(initial_history)))
        )
        store.publish(
            {
                STANDING: archived_metrics,
                OTHERS: label_weeks(standing_values(other_metrics)),
            }
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_table.upsert(_weekly_to_writes(batch_df), _keep_latest_writes, batch_id)

    process_available(weekly_stream, store, upsert_batch)
    return read_current_values(store)


def read_current_values(store: Editions) -> DataFrame:
    """Return one row per product, week and metric that has a value."""
    metrics = (
        {"metric_name": text(m.name), "metric_value": m.column}
        for m in ARCHIVED_METRICS
    )
    unpivoted_df = stack(store.read(STANDING), _WRITE_KEYS, metrics).filter(
        "metric_value IS NOT NULL"
    )
    return union_sources(store.read(OTHERS).drop(PERIOD), unpivoted_df)


def _history_to_writes(history_df: DataFrame) -> DataFrame:
    pivot_exprs = {
        m.column: f"if(metric_name = {text(m.name)}, metric_value, NULL)"
        for m in ARCHIVED_METRICS
    }
    return _resolve_ties_by_max(project(history_df, *_WRITE_KEYS, **pivot_exprs))


def _weekly_to_writes(weekly_df: DataFrame) -> DataFrame:
    columns = (*_PRODUCT_WEEK_KEYS, "source_file", *_METRIC_COLUMNS)
    return project(
        weekly_df.filter("asin IS NOT NULL"), *columns, processed_timestamp="loaded_at"
    )


def _resolve_ties_by_max(writes: DataFrame) -> DataFrame:
    """Deduplicate writes with the same key, timestamp and source, keeping each metric's maximum."""
    return aggregate(
        writes, _WRITE_KEYS, **{column: f"max({column})" for column in _METRIC_COLUMNS}
    )


def _keep_latest_writes(writes: DataFrame) -> DataFrame:
    """Set superseded values to null and drop rows whose metrics are all null."""
    newest_first = window(
        _PRODUCT_WEEK_KEYS, [f"{column} DESC" for column in _VERSION_COLUMNS]
    )
    running_window = f"OVER ({newest_first} ROWS UNBOUNDED PRECEDING)"
    latest_exprs = {
        column: f"if(count({column}) {running_window} = 1, {column}, NULL)"
        for column in _METRIC_COLUMNS
    }
    latest_df = project(
        _resolve_ties_by_max(repartition_by_keys(writes, _PRODUCT_WEEK_KEYS)),
        *_WRITE_KEYS,
        **latest_exprs,
    )
    return latest_df.filter(f"coalesce({comma_join(_METRIC_COLUMNS)}) IS NOT NULL")
