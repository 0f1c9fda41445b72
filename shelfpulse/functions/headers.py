"""Parse export headers, which encode a metric, a unit and a period in one string.

The four formats are ``Product GMS($)(Week 49 )``, ``Net PPM(Q1 2026)(%)``,
``Net Receipts (Units)(T12M)`` and ``GV(11/01/2026-11/08/2026)``. All matching is case-sensitive.
"""

from collections.abc import Mapping

from shelfpulse.functions.dates import MONTH_NAMES, SHORT_MONTHS, parse_slashed_date
from shelfpulse.functions.sql import (
    case_when,
    extract,
    let,
    matches,
    record,
    substitute,
    texts,
    map_lookup,
)

ID_HEADER = "ASIN"
# Headers for product attributes rather than metrics.
STATIC_HEADERS = (ID_HEADER, "Brand Name", "SKU", "Product Title")

_MONTH_WORDS = "|".join(f"{name}|{name[:3]}" for name in MONTH_NAMES)
_MONTH = rf"(?:Month\s*)?({_MONTH_WORDS}|\d\d?)\s*(\d{{4}})?"
_QUARTER = r"Q(?:uarter)?\s*([1-4])\s*(\d{4})?"
_RANGE = r"\d\d?/\d\d?/\d{4}-\d\d?/\d\d?/\d{4}"
_PERIOD = rf"(?s).\(((?:Week\s*\d+|T12M|{_MONTH}|{_QUARTER})\s*|{_RANGE})\)(?:\(%\))?\z"


def is_metric_header(header: str) -> str:
    return matches(header, _PERIOD)


def parse_header(header: str) -> str:
    """Parse a header into ``struct(metric_text, unit, period_type, period, week_number)``.

    ``period`` holds the raw period string and is null for non-metric headers.
    """
    is_week = "startswith(_period, 'Week')"
    period_type = case_when(
        (is_week, "'week'"),
        ("startswith(_period, 'T12M')", "'t12m'"),
        ("startswith(_period, 'Q')", "'quarter'"),
        ("contains(_period, '/')", "'daterange'"),
        otherwise="'month'",
    )
    is_percent = f"endswith({header}, '(%)')"
    unit = case_when(
        ("_mark = '($)'", "'$'"),
        ("_mark = '(Units)'", "'units'"),
        (f"{is_percent} OR {is_week} AND endswith(_text, '(%)')", "'%'"),
    )
    metric = let(
        record(
            metric_text="_text",
            unit=unit,
            period_type=period_type,
            period="_period",
            week_number=f"if({is_week}, try_cast(substr(_period, 5) AS INT), NULL)",
        ),
        _stem=f"substr({header}, 1, length({header}) - length(_period) - if({is_percent}, 5, 2))",
        _mark=case_when(
            (f"{is_percent} OR _stem IN ('($)', '(Units)')", "''"),
            ("endswith(_stem, '($)')", "'($)'"),
            ("endswith(_stem, '(Units)')", "'(Units)'"),
            otherwise="''",
        ),
        _text=_collapse_whitespace("substr(_stem, 1, length(_stem) - length(_mark))"),
    )
    is_static = f"{header} IN ({texts(STATIC_HEADERS)})"
    non_metric = record(
        metric_text=f"if({is_static}, {header}, NULL)",
        unit="string(NULL)",
        period_type=f"if({is_static}, 'static', 'undecoded')",
        period="string(NULL)",
        week_number="int(NULL)",
    )
    return let(
        f"if(_period = '', {non_metric}, {metric})", _period=extract(header, _PERIOD)
    )


def header_form(parsed: str) -> str:
    """Classify a parsed header's format, e.g. ``currency_week``, ``plain_t12m`` or ``static``."""
    unit = map_lookup(
        f"{parsed}.unit", {"$": "currency", "%": "percent", "units": "units"}
    )
    prefix = f"if({parsed}.period IS NULL, NULL, coalesce({unit}, 'plain'))"
    return f"concat_ws('_', {prefix}, {parsed}.period_type)"


def period_label(parsed: str) -> str:
    """Normalize the period label, e.g. ``Week 49``, ``T12M``, ``Nov 2026``, ``Q4`` or a range."""
    period_type = f"{parsed}.period_type"
    period = f"{parsed}.period"
    month, month_year = (
        extract(period, rf"\A{_MONTH}\s*\z", group) for group in (1, 2)
    )
    quarter, quarter_year = (extract(period, _QUARTER, group) for group in (1, 2))
    month_name = (
        f"coalesce(get({SHORT_MONTHS}, try_cast({month} AS INT) - 1), left({month}, 3))"
    )
    return case_when(
        (f"{period_type} = 'week'", "'Week ' || " + extract(period, r"(\d+)")),
        (f"{period_type} = 't12m'", "'T12M'"),
        (f"{period_type} = 'month'", f"rtrim({month_name} || ' ' || {month_year})"),
        (
            f"{period_type} = 'quarter'",
            f"rtrim('Q' || {quarter} || ' ' || {quarter_year})",
        ),
        otherwise=period,
    )


def range_week_start(period: str) -> str:
    """Return the Monday of the ISO week that most overlaps a seven-day range; otherwise null."""
    start, end = (
        parse_slashed_date(f"split_part({period}, '-', {index})") for index in (1, 2)
    )
    return let(
        f"if(datediff({end}, _first) = 7, trunc(date_add(_first, 3), 'WEEK'), NULL)",
        _first=start,
    )


def metric_name(parsed: str, aliases: Mapping[str, str]) -> str:
    """Return the canonical metric name, falling back to an identifier built from the header."""
    identifier = f"replace(translate({parsed}.metric_text, ' ()', '_'), '%', 'Pct')"
    return f"coalesce({_alias(parsed, aliases)}, {identifier})"


def confidence(parsed: str, aliases: Mapping[str, str]) -> str:
    """Rate a header match: HIGH (known), MEDIUM (substring), LOW (unknown) or ERROR (unparsed)."""
    name = f"{parsed}.metric_text"
    known = f"CAST(array({texts(aliases)}) AS ARRAY<STRING>)"
    is_partial = f"exists({known}, _known -> contains({name}, _known) OR contains(_known, {name}))"
    return case_when(
        (f"{parsed}.period_type = 'undecoded'", "'ERROR'"),
        (
            f"{parsed}.period_type = 'static' OR {_alias(parsed, aliases)} IS NOT NULL",
            "'HIGH'",
        ),
        (is_partial, "'MEDIUM'"),
        otherwise="'LOW'",
    )


def _alias(parsed: str, aliases: Mapping[str, str]) -> str:
    base_alias = map_lookup(f"{parsed}.metric_text", aliases)
    units_alias = map_lookup(f"{parsed}.metric_text || ' (Units)'", aliases)
    return case_when(
        (f"{parsed}.unit = 'units'", f"coalesce({units_alias}, {base_alias})"),
        (f"{parsed}.period IS NOT NULL", base_alias),
    )


def _collapse_whitespace(value: str) -> str:
    single_spaced = substitute(value, r"[\h\v]+", " ")
    return f"trim({single_spaced})"
