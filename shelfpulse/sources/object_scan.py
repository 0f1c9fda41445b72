"""Scan a byte range of a large JSON file independently of the preceding ranges.

The file contains flat objects, either as JSON Lines or as a single array, possibly on one line.
Every opening brace outside a string starts an object, so, as in ``line_scan``, each range is
scanned for both initial states: outside a string and inside one.

This module runs in Python workers and is pickled by value with each task, so the package does not
need to be installed on executors.
"""

import codecs
import re
import sys
from typing import Any, BinaryIO

from pyspark import cloudpickle

from shelfpulse.sources.line_scan import MAX_RECORD_BYTES, is_utf8

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEARCH_BYTES = 4096
# Splitting after one of these bytes never breaks a multibyte character or a backslash escape.
_PLAIN_BYTE = re.compile(rb"[^\\\x80-\xff]")
_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_UP_TO_OBJECT = re.compile(rb'(?:[^"{]++|"[^"]*+")*+(?=\{)')
_NON_WHITESPACE = re.compile(rb"[^ \t\r\n]")


def scan_range(stream: BinaryIO, start: int, stop: int) -> dict[str, Any]:
    """Scan from ``start`` to ``stop``, aligned to safe boundaries, for both initial quote states.

    Returns the same fields as ``line_scan.scan_range``, treating each object as a record.
    """
    start, stop = (
        offset and _find_offset_after(stream, _PLAIN_BYTE, offset - 1)
        for offset in (start, stop)
    )
    stream.seek(start)
    content = stream.read(stop - start)
    masked = _ESCAPE.sub(b"__", content)
    toggles_quote_state = masked.count(b'"') % 2 == 1

    def find_first_object(position: int) -> int | None:
        match = _UP_TO_OBJECT.match(masked, position)
        return match and start + match.end()

    return {
        "is_utf8": is_utf8(content),
        "plain_start": find_first_object(0),
        "quoted_start": (
            find_first_object(masked.index(b'"') + 1) if b'"' in masked else None
        ),
        "opens": toggles_quote_state,
        "stays_open": not toggles_quote_state,
    }


def read_part(stream: BinaryIO, start: int, stop: int) -> bytes:
    """Return the objects between two object offsets as a standalone file in the same layout.

    If more data follows, an empty object is appended as a placeholder for the next one. The file,
    including the separators between objects, is then valid if and only if all its parts are.
    """
    stream.seek(start)
    content = stream.read(stop - start)
    has_more = bool(stream.read(1))
    prefix, suffix = (b"[", b"{}]") if _is_json_array(stream) else (b"", b"{}")
    return (prefix if start else b"") + content + (suffix if has_more else b"")


def _is_json_array(stream: BinaryIO) -> bool:
    stream.seek(0)
    text_start = len(codecs.BOM_UTF8) if stream.read(3) == codecs.BOM_UTF8 else 0
    stream.seek(_find_offset_after(stream, _NON_WHITESPACE, text_start) - 1)
    return stream.read(1) == b"["


def _find_offset_after(stream: BinaryIO, pattern: re.Pattern, start: int) -> int:
    """Return the offset after the first matching byte from ``start``, or where the search stopped."""
    stream.seek(start)
    while stream.tell() < start + MAX_RECORD_BYTES and (
        chunk := stream.read(_SEARCH_BYTES)
    ):
        if match := pattern.search(chunk):
            return stream.tell() - len(chunk) + match.end()
    return stream.tell()
