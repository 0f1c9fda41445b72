"""Test that approximate queries and forecasts meet their documented accuracy."""

import math

import pytest

from shelfpulse.frames import with_columns
from shelfpulse.operators.models import forecast_revenue
from shelfpulse.operators.profitability import active_products
from shelfpulse.operators.statistics import compute_approx_distribution
from shelfpulse.plans.sales import conform_sales
from shelfpulse.queries import inputs
from shelfpulse.queries.models import revenue_forecast
from shelfpulse.queries.profitability import approx_active_products
from shelfpulse.queries.shared_sql import PRODUCT_WEEKS
from shelfpulse.queries.statistics import approx_distribution_statistics
from tests.brute_force.world import mean, values
from tests.support import assert_same_rows, rows_of

LEVELS = (25, 50, 75, 90, 95)
HELD_OUT_SQL = f"""
SELECT asin, week_start, actual_revenue,
    lag(actual_revenue) OVER (PARTITION BY asin ORDER BY week_start) AS naive_revenue
FROM (
    SELECT asin, week_start, arg_max(ordered_revenue, row_id) AS actual_revenue
    FROM {PRODUCT_WEEKS} WHERE week_start IS NOT NULL AND ordered_revenue >= 0 GROUP BY ALL)
QUALIFY naive_revenue IS NOT NULL AND dense_rank() OVER (ORDER BY week_start DESC) <= 4"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_accurate_for_large_group(spark):
    week_df = spark.range(0, 500_000, numPartitions=40).selectExpr(
        "1 AS w", "double(id) AS net_ppm"
    )
    estimates = compute_approx_distribution(week_df, by=["w"]).first()[-5:]
    assert estimates == pytest.approx(
        [5_000 * percentile for percentile in LEVELS], abs=1_000
    )


def test_active_product_estimate_is_accurate_and_ignores_duplicates(spark):
    raw_sales_df = spark.range(0, 300_000, numPartitions=1).selectExpr(
        "id % 100000 AS asin",
        "date_add(DATE'2026-02-01', int(id % 21)) AS snapshot_date",
        "1 AS ordered_units",
    )
    sales_df = conform_sales(raw_sales_df)
    counts, counts_with_duplicates = (
        {row[:3]: row.active_products for row in active_products(df).collect()}
        for df in (sales_df, sales_df.union(sales_df).repartition(5))
    )
    assert counts == counts_with_duplicates
    assert counts[2026, "year", 1] == pytest.approx(100_000, rel=0.03)


def test_forecast_beats_naive_baseline_without_target_leakage(spark, sample_dir):
    weekly_df = inputs.read_product_weeks(spark, sample_dir)
    forecast = forecast_revenue(weekly_df)
    rows = rows_of(forecast.predictions)
    error, naive_error = (
        mean(
            [
                abs(math.log1p(row[column]) - math.log1p(row["actual_revenue"]))
                for row in rows
            ]
        )
        for column in ("predicted_revenue", "naive_revenue")
    )
    assert (forecast.error, forecast.naive_error) == pytest.approx((error, naive_error))
    assert error < 0.95 * naive_error

    year, week, _ = max(row["week_start"] for row in rows).isocalendar()
    factor = f"if(week_year = {year} AND week_number = {week}, 1000, 1)"
    perturbed_forecast = forecast_revenue(
        with_columns(weekly_df, ordered_revenue=f"ordered_revenue * {factor}")
    )
    assert_same_rows(
        rows_of(perturbed_forecast.predictions), rows, ignoring=["actual_revenue"]
    )
