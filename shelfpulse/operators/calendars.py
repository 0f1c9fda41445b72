"""ISO weeks, calendar periods and the 4-5-4 fiscal calendar."""

from datetime import date

from pyspark.sql import DataFrame

from shelfpulse.frames import aggregate, with_columns, has_column, project
from shelfpulse.functions import dates
from shelfpulse.sizing import join_group_aggregates

FISCAL_PERIODS = ("fiscal_year", "fiscal_week", "fiscal_month", "fiscal_quarter")

# Minimum date range of a published calendar, and the fiscal years flagged for reporting.
CALENDAR_RANGE = (date(2020, 1, 1), date(2031, 12, 31))
REPORT_YEARS = (2024, 2026)


def add_week_start(weekly_df: DataFrame) -> DataFrame:
    """Add ``week_start``, the Monday of the row's ISO week, or null if the week is invalid."""
    return with_columns(
        weekly_df, week_start=dates.week_start("week_year", "week_number")
    )


def infer_week_year(
    weekly_df: DataFrame, base_year: int, batch_column: str = "source_file"
) -> DataFrame:
    """Add ``week_year`` to rows that only have a week number.

    A batch with both weeks >= 52 and weeks <= 2 spans a year boundary, so weeks <= 2 are assigned
    to the following year. If ``batch_column`` is missing, all rows are treated as one batch.
    """
    keyed_df = with_columns(
        weekly_df,
        _delivery=batch_column if has_column(weekly_df, batch_column) else "''",
    )
    batches = aggregate(
        keyed_df,
        ["_delivery"],
        _crosses="min(week_number) <= 2 AND max(week_number) >= 52",
    )
    year = f"{base_year:d} + if(_crosses AND week_number <= 2, 1, 0)"
    dated_df = with_columns(
        join_group_aggregates(keyed_df, batches, ["_delivery"]), week_year=year
    )
    return dated_df.drop("_delivery", "_crosses")


def add_calendar_periods(df: DataFrame, day: str) -> DataFrame:
    """Add the calendar year, quarter, month and ISO week derived from a date column."""
    return with_columns(
        df,
        period_year=f"year({day})",
        period_quarter=f"quarter({day})",
        period_month=f"month({day})",
        period_week=f"weekofyear({day})",
    )


def add_fiscal_periods(
    df: DataFrame, calendar: DataFrame | None = None, day: str = "snapshot_date"
) -> DataFrame:
    """Add the four fiscal periods for a date or timestamp column; null outside the calendar.

    ``calendar`` has one row per day and is small enough for Spark to broadcast automatically. If
    it is omitted, the default calendar is computed inline: years start on 1 February, months follow
    a 4-5-4 week pattern, and the last one or two days form week 53, which belongs to month 12.
    """
    if calendar is not None:
        period_lookup = project(calendar, *FISCAL_PERIODS, _day="calendar_date")
        return (
            with_columns(df, _day=f"date({day})")
            .join(period_lookup, "_day", "left")
            .drop("_day")
        )
    year = f"year({day}) - if(month({day}) = 1, 1, 0)"
    fiscal_df = with_columns(
        df,
        fiscal_year=year,
        fiscal_week=f"int(datediff(date({day}), make_date({year}, 2, 1)) DIV 7) + 1",
    )
    elapsed_weeks = "(if(fiscal_week = 53, 52, fiscal_week) - 1)"
    elapsed_quarters = f"int({elapsed_weeks} DIV 13)"
    week_offset = f"{elapsed_weeks} % 13"
    return with_columns(
        fiscal_df,
        fiscal_month=f"3 * {elapsed_quarters} + 1 + int({week_offset} >= 4) + int({week_offset} >= 9)",
        fiscal_quarter=f"{elapsed_quarters} + 1",
    )


def build_default_calendar(
    sales: DataFrame,
    date_range: tuple[date, date] = CALENDAR_RANGE,
    report_years: tuple[int, int] = REPORT_YEARS,
) -> DataFrame:
    """Build the default fiscal calendar dimension, extended to cover every sales date."""
    bounds = aggregate(
        sales,
        [],
        first_day=f"least(date(min(snapshot_date)), DATE'{date_range[0]}')",
        last_day=f"greatest(date(max(snapshot_date)), DATE'{date_range[1]}')",
    )
    offsets = project(
        bounds, "first_day", n="explode(sequence(0, datediff(last_day, first_day)))"
    )
    days = project(offsets, calendar_date="date_add(first_day, n)")
    return with_columns(
        add_fiscal_periods(days, day="calendar_date"),
        in_report_years=f"fiscal_year BETWEEN {report_years[0]:d} AND {report_years[1]:d}",
    )
