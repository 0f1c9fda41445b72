"""Parse raw file bytes into records and cells.

Spark's CSV and JSON readers use one dialect and one schema per scan, but these vary by source
file. They also tolerate malformed input that must be rejected here. These expressions let one
scan parse any mix of files inside the JVM. The regexes use possessive quantifiers, so matching
takes linear time and cannot overflow the stack, regardless of cell length.
"""

from collections.abc import Callable

from shelfpulse.functions.sql import (
    case_when,
    extract,
    extract_all,
    let,
    matches,
    text,
    texts,
)

# Candidate delimiters by name, in tie-breaking order.
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}
ENCODINGS = ("utf-8", "latin-1")

# CSV patterns, with § as a placeholder for the file's delimiter.
_QUOTED = r'"(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^§\r\n]++|\r(?!\n))*+"
_CELL = rf'(?:{_QUOTED}"?)?+{_UNQUOTED}'
_CLOSED_CELL = rf'(?:{_QUOTED}"|(?!")){_UNQUOTED}'
# A quote starts a quoted cell only at the start of the input or after a delimiter or line break.
_RECORD = rf'(?:[^"\r\n]++|(?<![^§\n]){_QUOTED}"?|"|\r(?!\n))++'
_CLOSED_RECORD = rf"\A{_CLOSED_CELL}(?:[§]{_CLOSED_CELL})*+\z"
_QUOTED_PARTS = r'(?s)\A"((?:[^"]++|"")*+)"(.*)'

# JSON patterns for flat objects.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR = rf"{_STRING}|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null"
_FIELD = rf"({_STRING})\s*+:\s*+({_SCALAR})"
_ANY_OBJECT = rf'\{{(?:[^"}}]++|{_STRING})*+\}}'


def has_byte_order_mark(content: str) -> str:
    return f"(substring({content}, 1, 3) = X'EFBBBF')"


def is_utf8(content: str) -> str:
    return f"is_valid_utf8(string({content}))"


def decode_text(content: str, encoding: str | None = None) -> str:
    """Decode bytes as UTF-8 and strip any BOM, falling back to Latin-1 for invalid UTF-8.

    Pass one of ``ENCODINGS`` to force an encoding; the result is null if decoding fails.
    """
    if encoding not in (None, *ENCODINGS):
        raise ValueError(f"the encoding must be one of {ENCODINGS}")
    latin1_text = f"decode({content}, 'ISO-8859-1')"
    if encoding == "latin-1":
        return latin1_text
    return case_when(
        (f"NOT {is_utf8(content)}", "NULL" if encoding else latin1_text),
        (has_byte_order_mark(content), f"string(substring({content}, 4))"),
        otherwise=f"string({content})",
    )


def detect_delimiter(body: str) -> str:
    """Return the most frequent candidate delimiter in the first non-empty line."""
    candidates = f"array({texts(DELIMITERS.values())})"
    return let(
        f"element_at({candidates}, int(array_position(_rests, array_min(_rests))))",
        _line=extract(body, r"\A(?:\r?\n)*+([^\n]*+)"),
        _rests=f"transform({candidates}, _sign -> octet_length(replace(_line, _sign)))",
    )


def parse_csv_records(body: str, delimiter: str | None = None) -> str:
    """Parse non-empty CSV records into arrays of unquoted cells; null on an unterminated quote.

    ``delimiter`` is a key of ``DELIMITERS`` and is auto-detected by default.
    """
    inner, suffix = (extract("_cell", _QUOTED_PARTS, group) for group in (1, 2))
    unquoted = f"""if(startswith(_cell, '"'), replace({inner}, '""', '"') || {suffix}, _cell)"""
    raw_cells = f"regexp_extract_all(_delimiter || _record, {_pattern_for_delimiter(f'[§]({_CELL})')}, 1)"
    cells = case_when(
        ("""contains(_record, '"')""", f"transform({raw_cells}, _cell -> {unquoted})"),
        otherwise=r"split(_record, '\\' || _delimiter)",
    )
    is_closed = f"regexp_like(element_at(_records, -1), {_pattern_for_delimiter(_CLOSED_RECORD)})"
    return let(
        f"if(size(_records) = 0 OR {is_closed}, transform(_records, _record -> {cells}), NULL)",
        _body=body,
        _delimiter=(
            text(DELIMITERS[delimiter]) if delimiter else detect_delimiter("_body")
        ),
        _records=f"regexp_extract_all(_body, {_pattern_for_delimiter(_RECORD)}, 0)",
    )


def json_text(token: str) -> str:
    """Convert a JSON scalar to text: unescape strings, map null to '' and leave others as is."""
    return case_when(
        (
            rf"contains({token}, '\\')",
            f"from_json('[' || {token} || ']', 'ARRAY<STRING>')[0]",
        ),
        (f"""startswith({token}, '"')""", f"""btrim({token}, '"')"""),
        (f"{token} = 'null'", "''"),
        otherwise=token,
    )


def parse_json_records(body: str, converter: Callable[[str], str] = json_text) -> str:
    """Parse JSON into a header row of keys in first-seen order, followed by one row per object.

    Return null unless the input is JSON Lines or a single array, containing only flat objects.
    Missing keys are read as ``null``, and duplicate keys use the last value. ``converter`` maps a
    raw JSON scalar to a cell value.
    """
    keys = f"transform({extract_all('_object', _FIELD, 1)}, _token -> {json_text('_token')})"
    last_index = "size(_own) - int(array_position(reverse(_own), _key))"
    aligned = f"transform(_names, _key -> coalesce(get(_tokens, {last_index}), 'null'))"
    row = let(
        f"transform(if(_own = _names, _tokens, {aligned}), _token -> {converter('_token')})",
        _tokens=extract_all("_object", _FIELD, 2),
    )
    table = let(
        f"concat(array(_names), zip_with(_objects, _keys, (_object, _own) -> {row}))",
        _objects=extract_all("_body", _ANY_OBJECT, 0),
        _keys=f"transform(_objects, _object -> {keys})",
        _names="array_distinct(flatten(_keys))",
    )
    return let(
        f"if({matches('_body', _flat_json_pattern())}, {table}, NULL)", _body=body
    )


def _pattern_for_delimiter(pattern: str) -> str:
    return case_when(
        *(
            (f"_delimiter = {text(delimiter)}", text(pattern.replace("§", delimiter)))
            for delimiter in DELIMITERS.values()
        )
    )


def _flat_json_pattern() -> str:
    def list_pattern(item: str, ws: str) -> str:
        return f"{ws}(?:{item}{ws}(?:,{ws}{item}{ws})*+)?+"

    def object_pattern(ws: str) -> str:
        return r"\{" + list_pattern(f"{_STRING}{ws}:{ws}(?:{_SCALAR})", ws) + r"\}"

    inline_ws = r"[ \t\r]*+"
    multiline_ws = r"[ \t\r\n]*+"
    json_lines = rf"(?:{object_pattern(inline_ws)}{inline_ws}(?:\n{multiline_ws}|\z))*+"
    json_array = (
        rf"\[{list_pattern(object_pattern(multiline_ws), multiline_ws)}\]{multiline_ws}"
    )
    return rf"\A{multiline_ws}(?:{json_array}|{json_lines})\z"
