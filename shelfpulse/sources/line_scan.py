"""Scan a byte range of a large CSV file independently of the preceding content.

At the start of a line, a parser is either between records or inside a quoted field, so each range
is scanned for both initial states. Counting quotes is not enough, because a quote opens a quoted
field only at the start of the field. All structural characters are ASCII, so no decoding is needed.

This module runs in Python workers and is pickled by value with each task, so the package does not
need to be installed on the executors.
"""

import codecs
import re
import sys
from collections.abc import Mapping
from io import BufferedReader
from typing import Any, BinaryIO

from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Longer records are treated as corrupt (e.g. an unmatched quote) and invalidate the whole file.
MAX_RECORD_BYTES = 256 << 20

# Regex templates, where § is a placeholder for the file's delimiter.
_QUOTED_FIELD_TAIL_PATTERN = r'(?:[^"]++|"")*+"'
_QUOTE_PATTERN = rf'(?<=[^§\n])"|"{_QUOTED_FIELD_TAIL_PATTERN}'
_RECORD_TAIL_PATTERN = (
    rf'{_QUOTED_FIELD_TAIL_PATTERN}(?:[^"\n]++|{_QUOTE_PATTERN})*+(?:\n|\Z)'
)
_UP_TO_OPEN_QUOTE_PATTERN = rf'(?:[^"]++|{_QUOTE_PATTERN})*+'


def open_if_unchanged(file_metadata: Mapping[str, Any]) -> BinaryIO | None:
    """Open a file, or return None if it is missing, inaccessible or changed since it was listed.

    Other errors propagate so that Spark retries the task.
    """
    filesystem, _ = fs.FileSystem.from_uri(file_metadata["root"])
    try:
        info = filesystem.get_file_info(file_metadata["path"])
        is_unchanged = (
            info.size == file_metadata["size"]
            and (info.mtime_ns or 0) // 1000 == file_metadata["micros"]
        )
        return (
            BufferedReader(filesystem.open_input_file(info.path), 1 << 16)
            if is_unchanged
            else None
        )
    except (FileNotFoundError, PermissionError):
        return None


def read_head(stream: BinaryIO, delimiters: str, skips_mark: bool) -> dict[str, Any]:
    """Return the text start offset, the most likely of ``delimiters`` and the header end offset."""
    text_start = (
        len(codecs.BOM_UTF8) if skips_mark and stream.read(3) == codecs.BOM_UTF8 else 0
    )
    stream.seek(text_start)
    lines = iter(lambda: stream.readline(MAX_RECORD_BYTES), b"")
    first_line = next((line for line in lines if line not in (b"\n", b"\r\n")), b"")
    delimiter = max(
        delimiters, key=lambda candidate: first_line.count(candidate.encode())
    )
    if _ends_inside_quotes(first_line, 0, delimiter):
        for line in lines:
            if (
                _find_record_end(line, delimiter) is not None
                or stream.tell() > MAX_RECORD_BYTES
            ):
                break
    return {
        "text_start": text_start,
        "delimiter": delimiter,
        "header_end": stream.tell(),
    }


def scan_range(
    stream: BinaryIO, head: Mapping[str, Any], start: int, stop: int
) -> dict[str, Any]:
    """Scan the lines that begin in ``[start, stop)`` for both initial parser states.

    ``plain_start`` and ``quoted_start`` give the offset of the first record when the range begins
    between records or inside a quoted field, respectively, or None if no record starts in it.
    ``opens`` and ``stays_open`` indicate whether the range ends inside a quoted field in each case.
    """
    stream.seek(max(start - 1, head["text_start"]))
    if start > head["text_start"]:
        stream.readline(stop - start + 1)
    first_line_offset, lines = stream.tell(), b""
    if first_line_offset < stop:
        lines = stream.read(stop - first_line_offset - 1) + stream.readline(
            MAX_RECORD_BYTES
        )
    delimiter = head["delimiter"]
    record_end = _find_record_end(lines, delimiter)
    return {
        "is_utf8": is_utf8(lines),
        "plain_start": first_line_offset if lines else None,
        "quoted_start": None if record_end is None else first_line_offset + record_end,
        "opens": _ends_inside_quotes(lines, 0, delimiter),
        "stays_open": record_end is None
        or _ends_inside_quotes(lines, record_end, delimiter),
    }


def read_part(stream: BinaryIO, header_end: int, start: int, stop: int) -> bytes:
    """Return the header plus the rows between two record boundaries as a standalone chunk."""
    headers = stream.read(header_end)
    start = max(start, header_end)
    stream.seek(start)
    return headers + stream.read(max(stop - start, 0))


def is_utf8(content: bytes) -> bool:
    try:
        content.decode()
    except UnicodeDecodeError:
        return False
    return True


def _find_match_end(
    pattern: str, lines: bytes, start: int, delimiter: str
) -> int | None:
    match = re.compile(pattern.replace("§", delimiter).encode()).match(lines, start)
    return match and match.end()


def _find_record_end(lines: bytes, delimiter: str) -> int | None:
    return _find_match_end(_RECORD_TAIL_PATTERN, lines, 0, delimiter)


def _ends_inside_quotes(lines: bytes, start: int, delimiter: str) -> bool:
    return _find_match_end(_UP_TO_OPEN_QUOTE_PATTERN, lines, start, delimiter) < len(
        lines
    )
