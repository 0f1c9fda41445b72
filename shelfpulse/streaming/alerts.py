"""Incrementally update revenue-drop alerts as weekly data arrives late or is restated."""

from pyspark.sql import DataFrame

from shelfpulse.frames import aggregate, with_columns, project, union_sources
from shelfpulse.functions.arithmetic import relative_change
from shelfpulse.functions.sql import comma_join
from shelfpulse.operators.calendars import add_week_start
from shelfpulse.operators.series import window
from shelfpulse.operators.status import column_status_expr
from shelfpulse.rules import DEFAULT_RULES, Rules
from shelfpulse.sinks.editions import Editions
from shelfpulse.sinks.keyed import KeyedTable
from shelfpulse.sources.tables import empty_table
from shelfpulse.streaming.batches import process_available
from shelfpulse.workspace import stage

REVENUE, ALERTS = "standing_revenue", "alerts"
_PRODUCT_WEEK_KEYS = ["asin", "week_start"]


def maintain_alerts(
    weekly_stream: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Update the alerts table at ``folder`` from a stream of weekly rows, and return it.

    A product's weekly revenue affects its alerts for that week and the next, so each micro-batch
    recomputes both and deletes alerts that no longer apply. Each week is bucketed by product, and
    only the buckets containing the batch's products are read.
    """
    store = Editions(weekly_stream.sparkSession, folder)
    revenue_table, alerts_table = (
        KeyedTable(store, name, "asin", segment="string(week_start)")
        for name in (REVENUE, ALERTS)
    )

    def process_batch(batch: DataFrame, batch_id: int | None) -> None:
        valid_rows = add_week_start(batch).filter(
            "asin IS NOT NULL AND week_start IS NOT NULL"
        )
        updates = stage(_newest(valid_rows))
        affected_keys = _shift_weeks(updates, 0, 1)
        adjacent_revenue, _ = revenue_table.around(_shift_weeks(updates, -1, 0, 1))
        new_alerts = compute_revenue_alerts(
            _newest(union_sources(updates, adjacent_revenue)), rules
        )
        new_alerts = new_alerts.join(affected_keys, _PRODUCT_WEEK_KEYS, "left_semi")
        existing_alerts, alert_buckets = alerts_table.around(affected_keys)
        unaffected_alerts = existing_alerts.join(
            affected_keys, _PRODUCT_WEEK_KEYS, "left_anti"
        )
        existing_revenue, revenue_buckets = revenue_table.around(updates)
        tables = {
            REVENUE: revenue_table.dealt(
                stage(_newest(union_sources(updates, existing_revenue)))
            ),
            ALERTS: alerts_table.dealt(
                stage(union_sources(new_alerts, unaffected_alerts))
            ),
        }
        store.publish(
            tables, {REVENUE: revenue_buckets, ALERTS: alert_buckets}, batch_id
        )

    process_available(weekly_stream, store, process_batch)
    if not alerts_table.exists:
        process_batch(empty_table(weekly_stream.sparkSession, "weekly_metrics"), None)
    return alerts_table.read()


def compute_revenue_alerts(
    weekly_revenue: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return red and amber revenue drops between consecutive weeks, given one row per product-week."""
    product_window = window(["asin"], ["week_start"])
    is_consecutive = (
        f"datediff(week_start, lag(week_start) OVER ({product_window})) = 7"
    )
    with_previous = with_columns(
        weekly_revenue.drop("row_id"),
        previous_revenue=f"if({is_consecutive}, lag(ordered_revenue) OVER ({product_window}), NULL)",
    )
    changes = with_columns(
        with_previous,
        revenue_wow=relative_change("ordered_revenue", "previous_revenue"),
    )
    with_status = with_columns(changes, status=column_status_expr("revenue_wow", rules))
    return with_status.filter("status IN ('RED', 'AMBER')")


def _newest(df: DataFrame) -> DataFrame:
    return aggregate(
        df,
        _PRODUCT_WEEK_KEYS,
        row_id="max(row_id)",
        ordered_revenue="max_by(ordered_revenue, row_id)",
    )


def _shift_weeks(df: DataFrame, *week_offsets: int) -> DataFrame:
    """Return each row's product-week key shifted by each of ``week_offsets``."""
    week_starts = comma_join(
        f"date_add(week_start, {7 * offset})" for offset in week_offsets
    )
    return project(df, "asin", week_start=f"explode(array({week_starts}))")
