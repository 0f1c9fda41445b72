"""Time-series queries on the weekly metrics table."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.metrics import CRITICAL_METRICS, WEEK_COLUMNS
from shelfpulse.operators import calendars, temporal
from shelfpulse.operators.series import SeriesSpec
from shelfpulse.queries import inputs
from shelfpulse.queries import shared_sql as sql
from shelfpulse.sources.tables import read_table

_WEEK_START_SERIES = SeriesSpec(period=("week_start",))
_PERIOD_COLUMNS = ("period_year", "period_quarter", "period_month", "period_week")
_WOW_COLUMNS = tuple(metric.change() for metric in CRITICAL_METRICS)
_ROLLING_COLUMNS = tuple(
    f"{m.column}_l{n}w" for m in CRITICAL_METRICS for n in temporal.TRAILING_WEEKS
)
_TO_DATE_COLUMNS = tuple(
    f"{m.column}_{suffix}" for m in CRITICAL_METRICS for suffix in ("mtd", "qtd", "ytd")
)
_PERIOD_CHANGE_COLUMNS = tuple(
    m.change(suffix) for m in CRITICAL_METRICS for suffix in ("mom", "qoq", "yoy")
)


def _read_valid_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    dated_df = calendars.add_week_start(inputs.read_product_weeks(spark, data_dir))
    return dated_df.filter("week_start IS NOT NULL")


def week_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each row's week start (Monday) and its calendar periods; null for an invalid week."""
    dated_df = calendars.add_week_start(read_table(spark, data_dir, "weekly_metrics"))
    periods_df = calendars.add_calendar_periods(dated_df, "week_start")
    return periods_df.selectExpr(
        "row_id", *WEEK_COLUMNS, "week_start", *_PERIOD_COLUMNS
    )


WEEK_DATES_SQL = f"""
SELECT row_id, week_year, week_number, {sql.WEEK_START} AS week_start,
    year(week_start)::INT AS period_year, quarter(week_start)::INT AS period_quarter,
    month(week_start)::INT AS period_month, weekofyear(week_start)::INT AS period_week
FROM weekly_metrics"""


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative change in each critical metric from the product's previous row."""
    changes_df = temporal.add_row_changes(inputs.read_product_weeks(spark, data_dir))
    return changes_df.selectExpr("row_id", "asin", *WEEK_COLUMNS, *_WOW_COLUMNS)


WEEK_OVER_WEEK_SQL = f"""
SELECT row_id, asin, week_year, week_number, {", ".join(sql.CHANGE_COLUMNS)}
FROM {sql.ROW_CHANGES}"""


def rolling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling sums (means for rates) over each product's last four and twelve rows."""
    rolling_df = temporal.add_trailing_windows(
        inputs.read_product_weeks(spark, data_dir)
    )
    return rolling_df.selectExpr("row_id", "asin", *_ROLLING_COLUMNS)


_AGG_FUNCTIONS = ("sum", "sum", "sum", "avg", "sum")
_TRAILING_SQL = ", ".join(
    sql.snap_to_zero(f"{{1}}({{0}}) OVER ({sql.ROW_ORDER} ROWS {n - 1} PRECEDING)")
    + f" AS {{0}}_l{n}w"
    for n in (4, 12)
)
ROLLING_WINDOWS_SQL = f"""
SELECT row_id, asin, {sql.format_each(_TRAILING_SQL, sql.CRITICAL_COLUMNS, _AGG_FUNCTIONS)}
FROM {sql.PRODUCT_WEEKS}"""


def to_date_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MTD, QTD and YTD metrics, assigning each week to the period containing its Monday."""
    metrics_df = temporal.add_to_date_metrics(
        _read_valid_weeks(spark, data_dir), _WEEK_START_SERIES
    )
    return metrics_df.selectExpr("row_id", "asin", "week_start", *_TO_DATE_COLUMNS)


_TO_DATE_WINDOW_SQL = (
    "PARTITION BY asin, date_trunc('{}', week_start) ORDER BY week_start, row_id"
)
_TO_DATE_SQL = ", ".join(
    "CASE WHEN {0} IS NOT NULL OR '{1}' = 'avg' THEN "
    + sql.snap_to_zero(f"{{1}}({{0}}) OVER ({_TO_DATE_WINDOW_SQL.format(grain)})")
    + f" END AS {{0}}_{grain[0]}td"
    for grain in ("month", "quarter", "year")
)
TO_DATE_METRICS_SQL = f"""
SELECT row_id, asin, week_start, {sql.format_each(_TO_DATE_SQL, sql.CRITICAL_COLUMNS, _AGG_FUNCTIONS)}
FROM {sql.PRODUCT_WEEKS} WHERE week_start IS NOT NULL"""


def period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare month, quarter and year values with the previous period, per product and metric."""
    return temporal.compute_period_over_period(
        _read_valid_weeks(spark, data_dir), _WEEK_START_SERIES
    )


_PERIOD_VALUE_SQL = "if(metric IN ('Net_PPM', 'Average_Selling_Price'), avg(v), sum(v))"
PERIOD_OVER_PERIOD_SQL = f"""
WITH grains AS (
    SELECT *, unnest(['month', 'quarter', 'year']) AS grain
    FROM {sql.METRIC_VALUES} WHERE week_start IS NOT NULL
), periods AS (
    SELECT asin, grain, date_trunc(grain, week_start)::DATE AS period_start, metric,
        {sql.snap_to_zero(_PERIOD_VALUE_SQL)} AS period_value
    FROM grains GROUP BY 1, 2, 3, 4
), pairs AS (
    SELECT *, lag(period_value) OVER (PARTITION BY asin, grain, metric ORDER BY period_start)
        AS previous_value
    FROM periods)
SELECT *, {sql.snap_to_zero(sql.change("period_value", "previous_value"))} AS period_change FROM pairs"""


def temporal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all time-series metrics for each product row in one wide table."""
    metrics_df = temporal.add_temporal_metrics(
        inputs.read_product_weeks(spark, data_dir)
    )
    return metrics_df.selectExpr(
        "row_id",
        "asin",
        "week_start",
        *_WOW_COLUMNS,
        *_ROLLING_COLUMNS,
        *_TO_DATE_COLUMNS,
        *_PERIOD_CHANGE_COLUMNS,
    )


_PIVOTED_CHANGES_SQL = ", ".join(
    f"max(period_change) FILTER (metric = '{metric.name}' AND grain = '{grain}') "
    f"AS {metric.change(suffix)}"
    for metric in CRITICAL_METRICS
    for grain, suffix in (("month", "mom"), ("quarter", "qoq"), ("year", "yoy"))
)
TEMPORAL_METRICS_SQL = f"""
SELECT row_id, w.asin, t.week_start, {", ".join((*_WOW_COLUMNS, *_ROLLING_COLUMNS, *_TO_DATE_COLUMNS))},
    p.* EXCLUDE (row_id)
FROM ({WEEK_OVER_WEEK_SQL}) w
JOIN ({ROLLING_WINDOWS_SQL}) r USING (row_id)
LEFT JOIN ({TO_DATE_METRICS_SQL}) t USING (row_id)
LEFT JOIN (
    SELECT row_id, {_PIVOTED_CHANGES_SQL}
    FROM {sql.PRODUCT_WEEKS} JOIN ({PERIOD_OVER_PERIOD_SQL}) USING (asin)
    WHERE period_start = date_trunc(grain, week_start) GROUP BY row_id
) p USING (row_id)"""
