"""Extract the vendor, date, week and year from file names, without using the current time."""

from shelfpulse.functions.dates import parse_iso_date, iso_year
from shelfpulse.functions.sql import case_when, extract, extract_all, substitute


def name_vendor(name: str) -> str:
    """Extract the five-character vendor code prefix from a file name like ``AB123-W49.csv``."""
    code = extract(name, r"\A([A-Z0-9]{5})-[^-]")
    return f"nullif({code}, '')"


def extract_watch_list_vendor_code(name: str) -> str:
    """Extract the variable-length vendor code prefix from a watch list's file name."""
    code = extract(name, r"\A([A-Z0-9]+)-")
    return f"nullif({code}, '')"


def name_date(name: str) -> str:
    """Return the first valid date among the leftmost YYYYMMDD, YYYY-MM-DD and YYYYMM (day 1)."""
    candidates = (
        substitute(extract(name, r"(\d{8})"), r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"),
        extract(name, r"(\d{4}-\d\d-\d\d)"),
        substitute(extract(name, r"(\d{6})(?!\d\d)"), r"(\d{4})(\d\d)", "$1-$2-01"),
    )
    return (
        f"coalesce({', '.join(parse_iso_date(candidate) for candidate in candidates)})"
    )


def extract_week(name: str) -> str:
    """Extract the last week number in a file name, e.g. 52 for ``W49-W52``."""
    return _extract_last_number(name, r"[Ww](\d+)")


def extract_year(name: str) -> str:
    return _extract_last_number(name, r"(20\d\d)")


def infer_reporting_year(name: str, modified_at: str) -> str:
    """Return the year in the file name, or infer it from the week number and modification time."""
    week = extract_week(name)
    year, month, day = (f"{part}({modified_at})" for part in ("year", "month", "day"))
    inferred_year = case_when(
        (f"{month} = 12 AND {week} >= 50 OR {month} = 1 AND {week} <= 2", year),
        (f"{month} = 1 AND {day} <= 7 AND {week} >= 50", f"{year} - 1"),
        (f"{month} = 12 AND {day} >= 25 AND {week} <= 2", f"{year} + 1"),
        otherwise=iso_year(modified_at),
    )
    return f"coalesce({extract_year(name)}, {inferred_year})"


def _extract_last_number(name: str, pattern: str) -> str:
    return f"try_cast(try_element_at({extract_all(name, pattern)}, -1) AS INT)"


def safe_folder_name(name: str) -> str:
    """Build a filesystem-safe name from a readable slug and a hash of the original name."""
    slug = f"left(regexp_replace({name}, '[^A-Za-z0-9]+', '-'), 64)"
    return f"{slug} || '-' || left(sha2({name}, 256), 16)"
