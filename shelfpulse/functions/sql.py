"""Literals and small combinators for Spark SQL expressions."""

from collections.abc import Iterable, Mapping


def text(value: str) -> str:
    """Build a string literal, escaping quotes, backslashes and variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
    return f"'{escaped}'"


def double(value: float) -> str:
    """Build a double literal; Spark would parse a bare ``0.5`` as a decimal."""
    return f"{float(value)!r}D"


def comma_join(items: Iterable[object]) -> str:
    return ", ".join(str(item) for item in items)


def texts(values: Iterable[str]) -> str:
    """Build comma-separated string literals for use in ``IN (...)`` or ``array(...)``."""
    return comma_join(text(value) for value in values)


def map_lookup(key: str, mapping: Mapping[str, str]) -> str:
    """Look up ``key`` in ``mapping``, evaluating to null if it is missing."""
    entries = texts(part for entry in mapping.items() for part in entry)
    return f"try_element_at(CAST(map({entries}) AS MAP<STRING, STRING>), {key})"


def record(**fields: object) -> str:
    """Build a struct from the given field expressions."""
    return f"named_struct({comma_join(f'{text(name)}, {value}' for name, value in fields.items())})"


def case_when(*branches: tuple[str, str], otherwise: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression from ordered ``(condition, value)`` branches."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if branches else otherwise


def let(body: str, **bindings: str) -> str:
    """Evaluate each binding once, in order, and make it available by name in ``body``.

    Spark does not eliminate common subexpressions inside a lambda, so expensive values are bound
    before reuse. Aggregating an empty array passes the initial value to the finish lambda without
    copying it.
    """
    for name, value in reversed(bindings.items()):
        body = (
            f"aggregate(array(), {value}, (_bound, _none) -> _bound, {name} -> {body})"
        )
    return body


def matches(value: str, pattern: str) -> str:
    return f"regexp_like({value}, {text(pattern)})"


def extract(value: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match, or an empty string if nothing matches."""
    return f"regexp_extract({value}, {text(pattern)}, {group})"


def extract_all(value: str, pattern: str, group: int = 1) -> str:
    return f"regexp_extract_all({value}, {text(pattern)}, {group})"


def substitute(value: str, pattern: str, replacement: str = "") -> str:
    return f"regexp_replace({value}, {text(pattern)}, {text(replacement)})"


def strip_whitespace(value: str) -> str:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return substitute(value, r"(?U)\A\s+|(?<!\s)\s++\z")


def is_blank(value: str) -> str:
    return "NOT " + matches(value, r"(?U)\S")


def first_position(array: str, item: str, condition: str) -> str:
    """Find the 1-based index of the first ``item`` that meets ``condition``, or 0 if none does."""
    return f"int(array_position(transform({array}, {item} -> {condition}), true))"


def cell_at(cells: str, column_no: str) -> str:
    """Get a cell by 1-based column number; empty if the row is short or the column is missing."""
    return f"coalesce(get({cells}, {column_no} - 1), '')"
