"""Tests for stream restarts: late data, restatements, and failures before and after publishing."""

from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from shelfpulse import storage
from shelfpulse.sources.tables import empty_table
from shelfpulse.streaming.alerts import maintain_alerts
from shelfpulse.streaming.batches import stream_table
from shelfpulse.streaming.history import upsert_history
from shelfpulse.streaming.profitability import maintain_monthly_profit
from tests.support import rows_of, write_table


@contextmanager
def stopping(after_publishing):
    """Inject and expect a stream failure just before or after a snapshot is published."""
    original_create_text = storage.create_text

    def inject_failure(*args):
        if after_publishing:
            original_create_text(*args)
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(storage, "create_text", inject_failure)
        yield


def make_weekly_row(row_id, week, revenue):
    row = {"row_id": row_id, "asin": "A", "week_year": 2026, "week_number": week}
    return row | {
        "ordered_revenue": revenue,
        "source_file": "f",
        "loaded_at": datetime(2026, 6, row_id),
    }


def test_restated_week_raises_and_clears_alerts(spark, tmp_path):
    def run_batch(file_name, *rows):
        write_table(tmp_path / "in", "weekly_metrics", rows, file_name)
        stream_df = stream_table(spark, tmp_path / "in", "weekly_metrics")
        alerts = maintain_alerts(stream_df, tmp_path / "out").collect()
        return {alert.week_start.isocalendar().week: alert.status for alert in alerts}

    assert (
        run_batch("gap", make_weekly_row(1, 1, 100.0), make_weekly_row(2, 3, 70.0))
        == {}
    )
    assert run_batch("late", make_weekly_row(4, 2, 100.0)) == {3: "RED"}
    assert run_batch(
        "restated", make_weekly_row(5, 2, 75.0), make_weekly_row(3, 2, 1.0)
    ) == {2: "RED"}
    assert run_batch("erased", make_weekly_row(6, 2, None)) == {}


def test_upsert_resumes_after_failure_and_ignores_nulls_and_stale_updates(
    spark, tmp_path
):
    def run_batch(row):
        write_table(tmp_path / "in", "weekly_metrics", [row], f"part-{row['row_id']}")
        stream_df = stream_table(spark, tmp_path / "in", "weekly_metrics")
        history_df = upsert_history(
            stream_df, empty_table(spark, "metric_history"), tmp_path / "out"
        )
        return [record.metric_value for record in history_df.collect()]

    assert run_batch(make_weekly_row(2, 1, 20.0)) == [20]
    with stopping(after_publishing=False):
        run_batch(make_weekly_row(3, 1, 30.0))
    assert run_batch(make_weekly_row(4, 1, None)) == [30]
    assert run_batch(make_weekly_row(1, 1, 10.0)) == [30]


@pytest.mark.parametrize("after_publishing", [False, True])
def test_failed_sales_batch_is_counted_exactly_once(spark, tmp_path, after_publishing):
    sales_row = (
        "A",
        "S",
        datetime(2026, 2, 3),
        "Tea",
        200.0,
        4,
        120.0,
        40.0,
        "orders.csv",
    )

    def run_batch(file_name):
        write_table(tmp_path / "in", "raw_sales", [sales_row], file_name)
        stream_df = stream_table(spark, tmp_path / "in", "raw_sales")
        return maintain_monthly_profit(stream_df, None, tmp_path / "out").collect()

    run_batch("first")
    with stopping(after_publishing):
        run_batch("second")
    assert run_batch("third") == [("A", 2026, 1, 3, 12, 480, 120, 25)]
