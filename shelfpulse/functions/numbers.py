"""Parse spreadsheet numbers with currencies, percentages, accounting parentheses and arrows."""

from shelfpulse.functions.sql import case_when, let, matches, substitute

# Currency symbols and codes to strip; amounts are never converted between currencies.
CURRENCY_SIGNS = "$€£¥"
CURRENCY_CODES = "USD AED SAR GBP EUR JPY CNY CAD AUD CHF INR KRW SEK NOK DKK".split()
# Trend arrows; a downward arrow makes the number negative.
RISING_ARROWS = "↑↗▲"
FALLING_ARROWS = "↓↘▼"

DECIMAL = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"

_CURRENCY = f"(?i)[{CURRENCY_SIGNS}]|{'|'.join(CURRENCY_CODES)}"
_BASIS_POINTS = "bps?"
_PERCENT = "%|percent|pct"
_FORMATTING = rf"(?i){_BASIS_POINTS}|{_PERCENT}|[\h\v+{RISING_ARROWS}{FALLING_ARROWS}]"
_PLAIN_NUMBER = r"\A-?\d{1,18}+(?:\.\d++)?%?\z"
_DECIMAL_COMMA = r"\.[^.]*,[^.,]*\z|\A[^.]*,[^.,]{1,2}\z"


def finite_or_null(value: str) -> str:
    """Replace non-finite doubles with null. Infinity times zero is NaN, which ``nanvl`` catches."""
    return f"nanvl({value} + {value} * 0D, CAST(NULL AS DOUBLE))"


def parse_number(cell: str) -> str:
    """Parse a cell as a double, returning null if it is not numeric.

    ``AED 1,234.56`` and ``1.234,56`` parse to 1234.56, ``(9.85)%`` to -0.0985 and ``25 bps`` to
    0.0025. Most cells look like ``12.5`` or ``12.5%`` and take a fast path with one regex match.
    """
    fast_path = f"double(replace({cell}, '%')) / if(endswith({cell}, '%'), 100D, 1D)"
    return f"if({matches(cell, _PLAIN_NUMBER)}, {fast_path}, {_parse_formatted_number(cell)})"


def has_percent_or_bps_unit(cell: str) -> str:
    """Check whether a cell has an explicit percent or basis-point unit."""
    has_unit = matches(substitute(cell, _CURRENCY), f"(?i){_BASIS_POINTS}|{_PERCENT}")
    return f"(contains({cell}, '%') OR {matches(cell, '[Pp]')} AND {has_unit})"


def implies_percentage_points(cell: str) -> str:
    """Check whether a cell implies its percent column uses percentage points (12.5 for 12.5%)."""
    return f"coalesce(NOT {has_percent_or_bps_unit(cell)} AND abs({parse_number(cell)}) > 1, false)"


def parse_cell_value(cell: str, in_points: str) -> str:
    """Parse a numeric cell, converting it to a fraction if its column uses percentage points."""
    return f"{parse_number(cell)} / if({in_points} AND NOT {has_percent_or_bps_unit(cell)}, 100D, 1D)"


def to_unit_count(value: str) -> str:
    """Cast to an integer unit count, truncating toward zero. Null or invalid values become 0."""
    return f"coalesce(try_cast({value} AS BIGINT), 0L)"


def _parse_formatted_number(cell: str) -> str:
    divisor = case_when(
        (matches("_amount", f"(?i){_BASIS_POINTS}"), "10000D"),
        (matches("_amount", f"(?i){_PERCENT}"), "100D"),
        otherwise="1D",
    )
    is_negative = f"_unsigned != _signed OR {matches('_amount', f'[{FALLING_ARROWS}]')}"
    is_decimal = matches("_digits", rf"\A{DECIMAL}\z")
    return let(
        f"if({is_negative}, -1D, 1D) * {finite_or_null('_size')} / {divisor} + 0D",
        _amount=substitute(cell, _CURRENCY),
        _signed=substitute("_amount", _FORMATTING),
        _unsigned=substitute("_signed", r"\A\(-?(.*)\)\z|\A-", "$1"),
        _digits=case_when(
            (
                matches("_unsigned", _DECIMAL_COMMA),
                "replace(replace(_unsigned, '.'), ',', '.')",
            ),
            otherwise="replace(_unsigned, ',')",
        ),
        _size=f"if({is_decimal}, double(_digits), NULL)",
    )
