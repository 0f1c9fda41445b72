"""Fiscal calendar and profitability queries on the sales table."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.frames import project
from shelfpulse.operators import calendars, profitability
from shelfpulse.plans.dimensions import publish_calendar
from shelfpulse.queries import shared_sql as sql
from shelfpulse.sources.tables import read_table
from shelfpulse.streaming.batches import backfill
from shelfpulse.streaming.profitability import maintain_monthly_profit
from shelfpulse.workspace import make_unique_path

_SALES_LINES = """(
    SELECT s.* REPLACE (coalesce(ccogs, 0) AS ccogs,
            coalesce(promotional_rebates, 0) AS promotional_rebates),
        fiscal_year, fiscal_week, fiscal_month, fiscal_quarter
    FROM raw_sales s LEFT JOIN retail_calendar ON snapshot_date::DATE = calendar_date)"""
_NET_SALES = "round(sum(l.ordered_revenue - l.promotional_rebates), 6) AS net_sales"
_GROSS_PROFIT = (
    "round(sum(l.ordered_revenue - l.promotional_rebates - l.ccogs), 6) AS gross_profit"
)
_NET_PPM = "100 * gross_profit / nullif(net_sales, 0) AS net_ppm"
_UNITS = "sum(l.ordered_units)::BIGINT AS ordered_units"
_DEFAULT_PERIODS = """
    year(day - INTERVAL 1 MONTH)::INT AS fiscal_year,
    ((day - make_date(fiscal_year, 2, 1)) // 7 + 1)::INT AS fiscal_week,
    CASE WHEN day IS NOT NULL THEN 1 + len(list_filter(
        [4, 9, 13, 17, 22, 26, 30, 35, 39, 43, 48], lambda last: last < fiscal_week))::INT
    END AS fiscal_month,
    ((fiscal_month + 2) // 3)::INT AS fiscal_quarter"""


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_sales")


def _read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_calendar")


def fiscal_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add fiscal periods from the retail calendar to each sales line and fill null costs with 0."""
    sales_df = _read_sales(spark, data_dir)
    lines_df = profitability.prepare_sales_lines(sales_df)
    enriched_df = calendars.add_fiscal_periods(
        lines_df, _read_calendar(spark, data_dir)
    )
    return enriched_df.selectExpr(*sales_df.columns, *calendars.FISCAL_PERIODS)


FISCAL_ENRICH_SQL = f"SELECT * FROM {_SALES_LINES}"


def fiscal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add fiscal periods from the default 4-5-4 calendar to each sales line."""
    enriched_df = calendars.add_fiscal_periods(_read_sales(spark, data_dir))
    sales_columns = ("asin", "sku", "snapshot_date", "ordered_revenue")
    return enriched_df.selectExpr(*sales_columns, *calendars.FISCAL_PERIODS)


FISCAL_PERIODS_SQL = f"""
SELECT asin, sku, snapshot_date, ordered_revenue, {_DEFAULT_PERIODS}
FROM (SELECT *, snapshot_date::DATE AS day FROM raw_sales)"""


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the default 4-5-4 calendar as CSV, covering all sales dates."""
    path = f"{make_unique_path(spark, 'calendar')}/calendar.csv"
    return publish_calendar(_read_sales(spark, data_dir), path)


FISCAL_CALENDAR_SQL = f"""
WITH bounds AS (
    SELECT least(min(snapshot_date)::DATE, DATE '2020-01-01') AS first_day,
        greatest(max(snapshot_date)::DATE, DATE '2031-12-31') AS last_day
    FROM raw_sales)
SELECT day AS calendar_date, {_DEFAULT_PERIODS},
    fiscal_year BETWEEN 2024 AND 2026 AS in_report_years
FROM (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM bounds)"""


def fiscal_week_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sales, gross profit, margin and four-week averages per product and fiscal week."""
    return profitability.fiscal_week_metrics(
        _read_sales(spark, data_dir), _read_calendar(spark, data_dir)
    )


_WEEK_METRICS_TEMPLATE = f"""
SELECT *, avg(net_ppm) OVER w AS net_ppm_4w_ma, avg(ordered_units) OVER w AS ordered_units_4w_ma
FROM (
    SELECT asin, fiscal_year, fiscal_week, fiscal_month, max(product_title) AS product_title,
        round(sum(l.ordered_revenue), 6) AS ordered_revenue, {_UNITS}, {_NET_SALES},
        round(sum(l.ccogs), 6) AS ccogs, {_GROSS_PROFIT}, {_NET_PPM}
    FROM {{lines}} l WHERE fiscal_year IS NOT NULL GROUP BY 1, 2, 3, 4)
WINDOW w AS (PARTITION BY asin ORDER BY fiscal_year, fiscal_week, fiscal_month ROWS 3 PRECEDING)"""
FISCAL_WEEK_METRICS_SQL = _WEEK_METRICS_TEMPLATE.format(lines=_SALES_LINES)


def listed_week_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fiscal week metrics for watch-listed products only.

    Uses the default calendar, which covers every date.
    """
    watch_lists_df = read_table(spark, data_dir, "watch_lists")
    return profitability.fiscal_week_metrics(
        _read_sales(spark, data_dir), watch_lists=watch_lists_df
    )


_LISTED_SALES_LINES = f"""(
    SELECT *, {_DEFAULT_PERIODS} FROM (
        SELECT * EXCLUDE ({", ".join(calendars.FISCAL_PERIODS)}), snapshot_date::DATE AS day
        FROM {_SALES_LINES} WHERE {sql.IS_LISTED}))"""
LISTED_WEEK_METRICS_SQL = _WEEK_METRICS_TEMPLATE.format(lines=_LISTED_SALES_LINES)


def profitability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross profit, margins and average price per product, SKU and snapshot."""
    return profitability.compute_profit_by_snapshot(_read_sales(spark, data_dir))


_PROFIT_TEMPLATE = f"""
SELECT *, 100 * gross_profit / nullif(ordered_revenue, 0) AS gross_margin_pct,
    gross_profit / nullif(ordered_units, 0) AS unit_margin,
    ordered_revenue / nullif(ordered_units, 0) AS avg_selling_price
FROM (
    SELECT asin, sku, {{period}}, round(sum(l.ordered_revenue), 6) AS ordered_revenue, {_UNITS},
        round(sum(l.ccogs), 6) AS ccogs,
        round(sum(l.promotional_rebates), 6) AS promotional_rebates, {_GROSS_PROFIT}
    FROM {_SALES_LINES} l GROUP BY asin, sku, {{period}})"""
PROFITABILITY_DAILY_SQL = _PROFIT_TEMPLATE.format(period="snapshot_date")


def profitability_fiscal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross profit, margins and average price per product, SKU and fiscal week."""
    return profitability.compute_profit_by_fiscal_week(
        _read_sales(spark, data_dir), _read_calendar(spark, data_dir)
    )


PROFITABILITY_FISCAL_SQL = _PROFIT_TEMPLATE.format(
    period=", ".join(calendars.FISCAL_PERIODS)
)


def vendor_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit and margin RAG status of watch-listed products per vendor and fiscal month."""
    return profitability.compute_vendor_profitability(
        _read_sales(spark, data_dir),
        _read_calendar(spark, data_dir),
        read_table(spark, data_dir, "watch_lists"),
        read_table(spark, data_dir, "vendor_map"),
    )


VENDOR_PROFITABILITY_SQL = f"""
SELECT list_vendor AS vendor_code, fiscal_year, fiscal_month, count(DISTINCT asin) AS products,
    {_UNITS}, {_NET_SALES}, {_GROSS_PROFIT}, {_NET_PPM},
    {sql.status("round(net_ppm, 6)", 5, 15)} AS net_ppm_rag
FROM {_SALES_LINES} l LEFT JOIN {sql.LIST_VENDORS} USING (asin)
WHERE fiscal_year IS NOT NULL AND {sql.IS_LISTED} GROUP BY 1, 2, 3"""


def sales_temporal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute period-to-date totals and MoM, QoQ and YoY changes per product and sales date."""
    return project(
        profitability.compute_daily_sales_metrics(_read_sales(spark, data_dir)),
        "asin",
        "sales_date",
        "ordered_revenue",
        "ordered_units",
        **{
            f"revenue_{suffix}": f"ordered_revenue_{suffix}"
            for suffix in ("mtd", "qtd", "ytd")
        },
        units_ytd="ordered_units_ytd",
        **{
            f"revenue_{suffix}": f"revenue_{suffix}" for suffix in ("mom", "qoq", "yoy")
        },
    )


_GRAINS = (("month", "quarter", "year"), ("mtd", "qtd", "ytd"), ("mom", "qoq", "yoy"))
_TO_DATE_WINDOW = (
    "OVER (PARTITION BY asin, date_trunc('{0}', sales_date) ORDER BY sales_date)"
)
_PREVIOUS_TOTAL = "lag(total) OVER (PARTITION BY asin, grain ORDER BY first_day)"
_PERIOD_CHANGE_SUBQUERY = """(SELECT change FROM changes c WHERE c.asin = d.asin AND grain = '{0}'
    AND first_day = date_trunc('{0}', sales_date)) AS revenue_{2}"""
SALES_TEMPORAL_METRICS_SQL = f"""
WITH days AS (
    SELECT asin, snapshot_date::DATE AS sales_date, sum(ordered_revenue) AS revenue, {_UNITS}
    FROM raw_sales l WHERE snapshot_date IS NOT NULL GROUP BY 1, 2
), periods AS (
    SELECT asin, grain, date_trunc(grain, sales_date) AS first_day, round(sum(revenue), 6) AS total
    FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM days) GROUP BY 1, 2, 3
), changes AS (SELECT *, {sql.change("total", _PREVIOUS_TOTAL)} AS change FROM periods)
SELECT asin, sales_date, round(revenue, 6) AS ordered_revenue, ordered_units,
    {sql.format_each("round(sum(revenue) " + _TO_DATE_WINDOW + ", 6) AS revenue_{1}", *_GRAINS)},
    (sum(ordered_units) {_TO_DATE_WINDOW.format("year")})::BIGINT AS units_ytd,
    {sql.format_each(_PERIOD_CHANGE_SUBQUERY, *_GRAINS)}
FROM days d"""


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of products sold per fiscal week, month, quarter and year."""
    return profitability.active_products(
        _read_sales(spark, data_dir), _read_calendar(spark, data_dir)
    )


def stream_fiscal_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales table and incrementally aggregate profit per product and fiscal month."""
    sales_stream = backfill(spark, data_dir, "raw_sales")
    return maintain_monthly_profit(
        sales_stream, _read_calendar(spark, data_dir), make_unique_path(spark, "profit")
    )


STREAM_FISCAL_PROFITABILITY_SQL = f"""
SELECT asin, fiscal_year, fiscal_month, count(*) AS line_count,
    {_UNITS}, {_NET_SALES}, {_GROSS_PROFIT}, {_NET_PPM}
FROM {_SALES_LINES} l WHERE fiscal_year IS NOT NULL GROUP BY 1, 2, 3"""
