"""Compute margins and profit from sales lines.

Every operator aggregates the lines before joining or windowing by product. This limits skew: Spark
partially aggregates a hot product in each map task, and the calendar bounds the resulting row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfpulse.frames import aggregate, with_columns, project, require_columns, stack
from shelfpulse.functions.arithmetic import (
    MONEY_DIGITS,
    money_sum,
    percent,
    round_half_up,
)
from shelfpulse.functions.sql import text
from shelfpulse.metrics import NET_MARGIN, REVENUE, UNITS
from shelfpulse.operators.calendars import FISCAL_PERIODS, add_fiscal_periods
from shelfpulse.operators.catalog import filter_listed_products
from shelfpulse.operators.series import SeriesSpec, window
from shelfpulse.operators.status import rag_status_expr
from shelfpulse.operators.temporal import TO_DATE_SUFFIXES, add_period_metrics
from shelfpulse.operators.vendors import list_vendor_of_products
from shelfpulse.rules import DEFAULT_RULES, Rules
from shelfpulse.sizing import join_lookup

REQUIRED_COLUMNS = (
    "asin",
    "sku",
    "snapshot_date",
    "product_title",
    "ordered_revenue",
    "ordered_units",
    "ccogs",
    "promotional_rebates",
)
FISCAL_MONTH = ("fiscal_year", "fiscal_month")
# Unlike the weekly metric of the same name, this margin is expressed as a percentage.
NET_PPM = percent("gross_profit", "net_sales")
MONTHLY_TOTALS = ("line_count", "ordered_units", "net_sales", "gross_profit")


def prepare_sales_lines(sales: DataFrame) -> DataFrame:
    """Validate required columns, fill null costs with 0, and add ``net_sales`` and ``gross_profit``."""
    require_columns(sales, REQUIRED_COLUMNS, "the sales table")
    costs = "coalesce(ccogs, 0D)"
    rebates = "coalesce(promotional_rebates, 0D)"
    return with_columns(
        sales,
        ccogs=costs,
        promotional_rebates=rebates,
        net_sales=f"ordered_revenue - {rebates}",
        gross_profit=f"ordered_revenue - {rebates} - {costs}",
    )


def prepare_fiscal_sales_lines(
    sales: DataFrame, calendar: DataFrame | None
) -> DataFrame:
    return add_fiscal_periods(prepare_sales_lines(sales), calendar).filter(
        "fiscal_year IS NOT NULL"
    )


def compute_profit_by_snapshot(
    sales: DataFrame, watch_lists: DataFrame | None = None
) -> DataFrame:
    """Compute profit, margins and average price per product, SKU and snapshot."""
    return _aggregate_profit(prepare_sales_lines(sales), ["snapshot_date"], watch_lists)


def compute_profit_by_fiscal_week(
    sales: DataFrame,
    calendar: DataFrame | None = None,
    watch_lists: DataFrame | None = None,
) -> DataFrame:
    """Compute profit, margins and average price per product, SKU and fiscal week.

    Lines outside the calendar are grouped under null periods.
    """
    return _aggregate_profit(
        add_fiscal_periods(prepare_sales_lines(sales), calendar),
        FISCAL_PERIODS,
        watch_lists,
    )


def fiscal_week_metrics(
    sales: DataFrame,
    calendar: DataFrame | None = None,
    watch_lists: DataFrame | None = None,
    window_weeks: int = 4,
) -> DataFrame:
    """Compute net sales, gross profit, margin and moving averages per product and fiscal week."""
    week_columns = ("fiscal_year", "fiscal_week", "fiscal_month")
    weekly_totals = aggregate(
        prepare_fiscal_sales_lines(sales, calendar),
        ("asin", *week_columns),
        product_title="max(product_title)",
        ordered_revenue=money_sum("ordered_revenue"),
        ordered_units="sum(ordered_units)",
        **{
            amount: money_sum(amount)
            for amount in ("net_sales", "ccogs", "gross_profit")
        },
    )
    trailing_window = (
        f"OVER ({window(['asin'], week_columns)} ROWS {window_weeks - 1} PRECEDING)"
    )
    moving_averages = {
        f"{c}_{window_weeks}w_ma": f"avg({c}) {trailing_window}"
        for c in ("net_ppm", UNITS.column)
    }
    return with_columns(
        with_columns(
            filter_listed_products(weekly_totals, watch_lists), net_ppm=NET_PPM
        ),
        **moving_averages,
    )


def monthly_totals(sales: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Compute totals per product and fiscal month, unrounded so they can be re-aggregated."""
    sales_lines = with_columns(
        prepare_fiscal_sales_lines(sales, calendar), line_count="1L"
    )
    return add_up(sales_lines, ("asin", *FISCAL_MONTH))


def add_up(totals: DataFrame, keys: Sequence[str], **agg_exprs: str) -> DataFrame:
    return aggregate(
        totals, keys, **agg_exprs, **{c: f"sum({c})" for c in MONTHLY_TOTALS}
    )


def add_net_margin(totals: DataFrame) -> DataFrame:
    """Round fully aggregated monthly totals and add the net margin."""
    rounded_exprs = {
        amount: round_half_up(amount, MONEY_DIGITS)
        for amount in ("net_sales", "gross_profit")
    }
    return with_columns(with_columns(totals, **rounded_exprs), net_ppm=NET_PPM)


def compute_vendor_profitability(
    sales: DataFrame,
    calendar: DataFrame | None,
    watch_lists: DataFrame,
    vendor_map: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute profit and margin RAG status for watch-listed products per vendor and fiscal month."""
    product_totals = filter_listed_products(
        monthly_totals(sales, calendar), watch_lists
    )
    totals_with_vendor = join_lookup(
        product_totals, list_vendor_of_products(watch_lists, vendor_map), ["asin"]
    )
    vendor_totals = add_up(
        totals_with_vendor.withColumnRenamed("list_vendor", "vendor_code"),
        ("vendor_code", *FISCAL_MONTH),
        products="count(*)",
    )
    margin_ratio = round_half_up("net_ppm / 100", MONEY_DIGITS + 2)
    status = rag_status_expr(margin_ratio, rules.thresholds.get(NET_MARGIN.column))
    return with_columns(add_net_margin(vendor_totals), net_ppm_rag=status).drop(
        "line_count"
    )


def compute_daily_sales_metrics(sales: DataFrame) -> DataFrame:
    """Compute daily sales, to-date totals, and month, quarter and year changes per product."""
    daily_totals = aggregate(
        with_columns(
            sales.filter("snapshot_date IS NOT NULL"), sales_date="date(snapshot_date)"
        ),
        ("asin", "sales_date"),
        ordered_revenue="sum(ordered_revenue)",
        ordered_units="sum(ordered_units)",
    )
    series = SeriesSpec(period=("sales_date",), row_id=None)
    partitioned_df = daily_totals.repartition("asin")
    metrics_df = add_period_metrics(
        partitioned_df, series, [REVENUE, UNITS], digits=MONEY_DIGITS
    )
    revenue_columns = [
        REVENUE.column,
        *(f"{REVENUE.column}_{suffix}" for suffix in TO_DATE_SUFFIXES.values()),
    ]
    return with_columns(
        metrics_df,
        **{amount: round_half_up(amount, MONEY_DIGITS) for amount in revenue_columns},
    )


def active_products(
    sales: DataFrame, calendar: DataFrame | None = None, precision: int = 14
) -> DataFrame:
    """Estimate the number of distinct products sold per fiscal week, month, quarter and year.

    Sketches are built once at the weekly grain, then merged into coarser grains. A theta sketch
    keeps the ``2 ** precision`` smallest hashes: it is exact below that many products, accurate to
    about 1% above that, and unaffected by row order or duplicates.
    """
    sales_lines = prepare_fiscal_sales_lines(sales, calendar).filter(
        "asin != '' AND ordered_units > 0"
    )
    weekly_sketches = aggregate(
        sales_lines,
        FISCAL_PERIODS,
        lines="count(*)",
        sketch=f"theta_sketch_agg(asin, {precision:d})",
    )
    grains = {grain: f"fiscal_{grain}" for grain in ("week", "month", "quarter")} | {
        "year": "1"
    }
    period_sketches = stack(
        weekly_sketches,
        ("fiscal_year", "lines", "sketch"),
        (
            {"grain": text(grain), "period_no": period_expr}
            for grain, period_expr in grains.items()
        ),
    )
    return aggregate(
        period_sketches,
        ("fiscal_year", "grain", "period_no"),
        line_count="sum(lines)",
        active_products=f"theta_sketch_estimate(theta_union_agg(sketch, {precision:d}))",
    )


def _aggregate_profit(
    sales_lines: DataFrame, period_columns: Sequence[str], watch_lists: DataFrame | None
) -> DataFrame:
    totals = aggregate(
        sales_lines,
        ("asin", "sku", *period_columns),
        ordered_revenue=money_sum("ordered_revenue"),
        ordered_units="sum(ordered_units)",
        **{c: money_sum(c) for c in ("ccogs", "promotional_rebates", "gross_profit")},
    )
    return project(
        filter_listed_products(totals, watch_lists),
        "*",
        gross_margin_pct=percent("gross_profit", "ordered_revenue"),
        unit_margin="try_divide(gross_profit, ordered_units)",
        avg_selling_price="try_divide(ordered_revenue, ordered_units)",
    )
