"""ISO week helpers and parsers for source date formats. Invalid dates return null."""

from shelfpulse.functions.sql import case_when, matches, substitute, texts

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
SHORT_MONTHS = f"array({texts(name[:3] for name in MONTH_NAMES)})"

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"\A{_YEAR}-\d\d?-\d\d?\z"
_ISO_TIMESTAMP = rf"\A{_YEAR}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"
_SLASHED_DATE = rf"\A(\d\d?)/(\d\d?)/({_YEAR})\z"
_DAY_HEADING = r"\A[A-Za-z]{3} [A-Z][a-z]{2} \d\d? \d{4}\z"


def week_start(year: str, week: str) -> str:
    """Return the Monday of an ISO week, or null if the year has no such week."""
    first_monday = f"trunc(make_date({year}, 1, 4), 'WEEK')"
    last_week = f"weekofyear(make_date({year}, 12, 28))"
    return case_when(
        (f"({year}) NOT BETWEEN 1 AND 9999 OR {week} < 1", "NULL"),
        (
            f"{week} <= 52 OR {week} = {last_week}",
            f"date_add({first_monday}, 7 * ({week} - 1))",
        ),
    )


def iso_year(date: str) -> str:
    return f"extract(YEAROFWEEK FROM {date})"


def iso_week_columns(date: str) -> dict[str, str]:
    """Return the ``week_year`` and ``week_number`` expressions for a date."""
    return {"week_year": iso_year(date), "week_number": f"weekofyear({date})"}


def parse_iso_date(value: str) -> str:
    """Parse a date formatted like ``2026-12-05``."""
    return f"if({matches(value, _ISO_DATE)}, try_cast({value} AS DATE), NULL)"


def parse_slashed_date(value: str) -> str:
    """Parse a month-first date formatted like ``12/5/2026``."""
    iso_date = substitute(value, _SLASHED_DATE, "$3-$1-$2")
    return f"if({matches(value, _SLASHED_DATE)}, try_cast({iso_date} AS DATE), NULL)"


def parse_heading_date(value: str) -> str:
    """Parse a date formatted like ``Sat Dec 05 2026``. The weekday is not validated."""
    month, day, year = (f"split_part({value}, ' ', {index})" for index in (2, 3, 4))
    iso_date = f"concat_ws('-', {year}, string(array_position({SHORT_MONTHS}, {month})), {day})"
    return f"if({matches(value, _DAY_HEADING)}, {parse_iso_date(iso_date)}, NULL)"


def parse_timestamp(value: str) -> str:
    """Parse an ISO date with an optional time, or an M/D/YYYY date, as ``TIMESTAMP_NTZ``."""
    return case_when(
        (matches(value, _ISO_TIMESTAMP), f"try_cast({value} AS TIMESTAMP_NTZ)"),
        otherwise=f"CAST({parse_slashed_date(value)} AS TIMESTAMP_NTZ)",
    )
