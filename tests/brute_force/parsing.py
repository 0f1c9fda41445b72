"""Brute-force reference parsers for files, headers and cells."""

import calendar
import json
import math
import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cached_property

STATIC_HEADERS = ("ASIN", "Brand Name", "SKU", "Product Title")
CURRENCIES = (
    "$ € £ ¥ usd aed sar gbp eur jpy cny cad aud chf inr krw sek nok dkk".split()
)
MONTHS = "|".join(calendar.month_name[1:] + calendar.month_abbr[1:])
PERIOD_PATTERNS = {
    "week": r"Week *([0-9]+) *",
    "t12m": r"T12M *",
    "daterange": r"(\d{1,2}/\d{1,2}/\d{4})-(\d{1,2}/\d{1,2}/\d{4})",
    "month": rf"(?:Month *)?({MONTHS}|\d{{1,2}}) *(\d{{4}})? *",
    "quarter": r"(?:Q|Quarter) *([1-4]) *(\d{4})? *",
}
UNIT_PATTERNS = {
    "$": r"\(\$\)\({}\)",
    "%": r"\({}\)\(%\)",
    "units": r"\(Units\)\({}\)",
    None: r"\({}\)",
}


def call_or_none(func, *args):
    try:
        return func(*args)
    except (ValueError, OverflowError):
        return None


def strip_currency(cell):
    cell = cell.lower()
    for currency in CURRENCIES:
        cell = cell.replace(currency, "")
    return cell


def get_unit_divisor(cell):
    cell = strip_currency(cell)
    return 10_000 if "bp" in cell else 100 if re.search("%|percent|pct", cell) else 1


def number(cell):
    text = "".join(strip_currency(cell).split())
    for token in ("bps", "bp", "percent", "pct", *"%+↑↗▲↓↘▼"):
        text = text.replace(token, "")
    is_negative = any(arrow in cell for arrow in "↓↘▼")
    if text.startswith("(") and text.endswith(")"):
        is_negative, text = True, text[1:-1]
    if text.startswith("-"):
        is_negative, text = True, text[1:]
    if "," in text and "." in text:
        text = text.replace(
            "." if text.rfind(",") > text.rfind(".") else ",", ""
        ).replace(",", ".")
    elif "," in text:
        text = text.replace(",", "." if len(text.rpartition(",")[2]) in (1, 2) else "")
    if not re.fullmatch(r"([0-9]+\.?[0-9]*|\.[0-9]+)(e-?[0-9]+)?", text) or math.isinf(
        float(text)
    ):
        return None
    return float(text) / get_unit_divisor(cell) * (-1 if is_negative else 1)


@dataclass(frozen=True)
class Header:
    text: str | None
    kind: str
    unit: str | None = None
    parts: tuple = ()

    @classmethod
    def of(cls, raw):
        if raw in STATIC_HEADERS:
            return cls(raw, "static")
        for unit, template in UNIT_PATTERNS.items():
            for kind, period_pattern in PERIOD_PATTERNS.items():
                if match := re.fullmatch(
                    "(.+?)" + template.format(period_pattern), raw, re.DOTALL
                ):
                    text = " ".join(match[1].split())
                    is_percent = (
                        unit is None and kind == "week" and text.endswith("(%)")
                    )
                    return cls(
                        text, kind, "%" if is_percent else unit, match.groups()[1:]
                    )
        return cls(None, "undecoded")

    @property
    def is_metric(self):
        return self.kind in PERIOD_PATTERNS

    @property
    def week(self):
        return int(self.parts[0]) if self.kind == "week" else None

    @property
    def label(self):
        if self.kind in ("month", "quarter"):
            name, year = self.parts
            if self.kind == "quarter":
                name = f"Q{name}"
            elif name.isdigit() and 1 <= int(name) <= 12:
                name = calendar.month_abbr[int(name)]
            return name[:3] + (f" {year}" if year else "")
        if self.kind == "week":
            return f"Week {self.parts[0]}"
        return {"t12m": "T12M", "daterange": "-".join(self.parts)}.get(self.kind)

    def alias(self, aliases):
        units_alias = (
            aliases.get(f"{self.text} (Units)") if self.unit == "units" else None
        )
        return (units_alias or aliases.get(self.text)) if self.is_metric else None

    def metric(self, aliases):
        if self.text is None:
            return None
        slug = re.sub(r"[()]", "", self.text.replace(" ", "_").replace("%", "Pct"))
        return self.alias(aliases) or slug

    def confidence(self, aliases):
        if self.kind == "undecoded":
            return "ERROR"
        if self.kind == "static" or self.alias(aliases):
            return "HIGH"
        return (
            "MEDIUM"
            if any(self.text in a or a in self.text for a in aliases)
            else "LOW"
        )


def parse_csv_records(text, delimiter):
    records = []
    cells = []
    cell = ""
    cell_started = False
    pos = 0
    while pos <= len(text):
        if text.startswith('"', pos) and not cell_started:
            pos, cell_started = pos + 1, True
            while not text.startswith('"', pos) or text.startswith('""', pos):
                if pos == len(text):
                    return None
                cell += text[pos]
                pos += 2 if text[pos] == '"' else 1
        elif pos == len(text) or text[pos] == "\n":
            if cells or cell_started:
                records.append([*cells, cell])
            cells, cell, cell_started = [], "", False
        elif text[pos] == delimiter:
            cells = [*cells, cell]
            cell = ""
            cell_started = False
        elif not text.startswith("\r\n", pos):
            cell, cell_started = cell + text[pos], True
        pos += 1
    return records


class JsonNumber(str):
    """A JSON number stored as its original source text."""


def parse_json_objects(text):
    def parse(document):
        return json.loads(
            document, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=list
        )

    try:
        is_array = text.lstrip().startswith("[")
        objects = (
            parse(text)
            if is_array
            else [parse(x) for x in text.split("\n") if x.strip()]
        )
    except ValueError:
        return None
    for item in objects:
        if not isinstance(item, dict) or any(
            isinstance(v, dict | list) for v in item.values()
        ):
            return None
    return objects


def format_json_cell(value):
    return (
        ""
        if value is None
        else json.dumps(value) if isinstance(value, bool) else str(value)
    )


@dataclass
class File:
    file_path: str
    modified_at: datetime
    file_bytes: bytes | None

    def __post_init__(self):
        self.folder, _, self.name = self.file_path.rpartition("/")
        self.suffix = (
            "." + self.name.lower().rpartition(".")[2] if "." in self.name else ""
        )
        self.is_workbook = self.suffix in (".xlsx", ".xls", ".xlsm")
        self.is_data = self.name[0] != "." and (
            self.is_workbook or self.suffix in (".csv", ".json")
        )
        self.is_csv = self.is_data and self.suffix == ".csv"
        records = self._records()
        self.is_sound = records is not None
        self.is_daily = self.is_sound and self._named_daily
        has_header = bool(records) and not self.is_daily
        self.headers, self.rows = (
            (records[0], records[1:]) if has_header else ([], records or [])
        )
        self.rows = [row + [""] * (len(self.headers) - len(row)) for row in self.rows]
        self.decoded = [Header.of(raw) for raw in self.headers]
        is_performance_csv = self.is_csv and self.folder == "weekly/performance"
        self.is_export = is_performance_csv and "ASIN" in self.headers

    @property
    def _named_daily(self):
        return self.is_csv and "daily" in self.name.lower()

    @cached_property
    def is_utf8(self):
        return call_or_none(self.file_bytes.decode) is not None

    @cached_property
    def text(self):
        return self.file_bytes.decode("utf-8-sig" if self.is_utf8 else "latin-1")

    @cached_property
    def delimiter(self):
        first_line = next((line for line in re.split(r"\r?\n", self.text) if line), "")
        return max(",;\t|", key=first_line.count)

    def _records(self):
        if not self.is_data or self.is_workbook or self.file_bytes is None:
            return None
        if self.is_csv:
            records = parse_csv_records(self.text, self.delimiter)
            has_extra_columns = any(
                len(record) > len(records[0]) for record in records or []
            )
            return None if has_extra_columns and not self._named_daily else records
        if (objects := parse_json_objects(self.text)) is None:
            return None
        keys = list(dict.fromkeys(key for item in objects for key in item))
        return [
            keys,
            *([format_json_cell(item.get(key)) for key in keys] for item in objects),
        ]

    @property
    def vendor(self):
        return self.name[:5] if re.match("[A-Z0-9]{5}-[^-]", self.name) else None

    @property
    def named_date(self):
        for pattern in (
            r"(\d{4})(\d\d)(\d\d)",
            r"(\d{4})-(\d\d)-(\d\d)",
            r"(\d{4})(\d\d)(?!\d\d)",
        ):
            if match := re.search(pattern, self.name):
                if parsed_date := call_or_none(
                    date, *[*map(int, match.groups()), 1][:3]
                ):
                    return parsed_date
        return None

    @property
    def named_week(self):
        return next(map(int, reversed(re.findall(r"[wW](\d+)", self.name))), None)

    @property
    def named_year(self):
        return next(map(int, reversed(re.findall(r"20\d\d", self.name))), None)

    @property
    def year(self):
        week, mtime = self.named_week, self.modified_at
        if self.named_year:
            return self.named_year
        if (
            week is not None
            and week >= 50
            and (mtime.month == 12 or f"{mtime:%m%d}" <= "0107")
        ):
            return mtime.year - (mtime.month == 1)
        if (
            week is not None
            and week <= 2
            and (mtime.month == 1 or f"{mtime:%m%d}" >= "1225")
        ):
            return mtime.year + (mtime.month == 12)
        return mtime.isocalendar().year

    @cached_property
    def mondays(self):
        """The week start date (Monday) of each column, or None if it has no valid week."""
        weeks = [header.week for header in self.decoded if header.kind == "week"]
        spans_year_end = bool(weeks) and min(weeks) <= 2 and max(weeks) >= 52

        def get_week_start(header):
            if header.kind == "week":
                year = self.year + (spans_year_end and header.week <= 2)
                return call_or_none(date.fromisocalendar, year, header.week, 1)
            if header.kind == "daterange":
                start, end = (
                    call_or_none(datetime.strptime, day, "%m/%d/%Y")
                    for day in header.parts
                )
                if start and end and (end - start).days == 7:
                    midpoint = start.date() + timedelta(3)
                    return midpoint - timedelta(midpoint.weekday())
            return None

        return [get_week_start(header) for header in self.decoded]

    @cached_property
    def in_points(self):
        return [
            header.unit == "%"
            and any(
                get_unit_divisor(row[i]) == 1 and abs(number(row[i]) or 0) > 1
                for row in self.rows
            )
            for i, header in enumerate(self.decoded)
        ]

    def value(self, row, column):
        parsed = number(row[column])
        rescale = (
            parsed is not None
            and self.in_points[column]
            and get_unit_divisor(row[column]) == 1
        )
        return parsed / 100 if rescale else parsed

    def static(self, row, header):
        return (
            (row[self.headers.index(header)] or None)
            if header in self.headers
            else None
        )

    @cached_property
    def product_rows(self):
        """``(row_no, asin, cells)`` for each row, excluding total rows (those with no ASIN)."""
        rows = (
            (n, self.static(row, "ASIN"), row) for n, row in enumerate(self.rows, 1)
        )
        return [row for row in rows if row[1]]

    @cached_property
    def ids(self):
        return {asin for _, asin, _ in self.product_rows}
