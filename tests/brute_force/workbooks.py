"""Independent reference reader that loads whole workbooks and parses them into typed cells."""

import io
import re
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property, reduce
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zipfile import BadZipFile, ZipFile

from tests.brute_force.parsing import File

_EMPTY, _ID = ("empty", ""), ("text", "ASIN")


def _find_elements(node, name):
    return node.getElementsByTagName(name)


def _text(node, name):
    return "".join(
        child.data for tag in _find_elements(node, name) for child in tag.childNodes
    )


def _column(cell, position):
    letters = cell.getAttribute("r").rstrip("0123456789")
    return (
        reduce(lambda acc, letter: 26 * acc + ord(letter) - 64, letters, 0) or position
    )


def _parse_style_types(styles):
    """Yield the numeric cell type (date, percent or number) for each cell style."""
    formats = _find_elements(styles, "numFmt")
    codes = {
        entry.getAttribute("numFmtId"): entry.getAttribute("formatCode")
        for entry in formats
    }
    for style in _find_elements(_find_elements(styles, "cellXfs")[0], "xf"):
        format_id = style.getAttribute("numFmtId") or "0"
        code = re.sub(r'".*?"|\[.*?]', "", codes.get(format_id, "")).lower()
        if 14 <= int(format_id) <= 22 or "y" in code or "d" in code:
            yield "date"
        else:
            yield "percent" if format_id in ("9", "10") or "%" in code else "number"


def _parse_sheets(archive):
    parts = {
        name: minidom.parseString(archive.read(name)) for name in archive.namelist()
    }
    strings_xml = parts.get("xl/sharedStrings.xml")
    strings = (
        [_text(item, "t") for item in _find_elements(strings_xml, "si")]
        if strings_xml
        else []
    )
    style_types = list(_parse_style_types(parts["xl/styles.xml"]))
    uses_1904_epoch = re.search(
        rb'date1904="(1|true)"', archive.read("xl/workbook.xml")
    )
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    def parse_cell(cell):
        kind = cell.getAttribute("t") or "n"
        value = _text(cell, "v")
        if kind == "n" and value:
            kind = style_types[int(cell.getAttribute("s") or 0)]
            if kind == "date":
                value = f"{epoch + timedelta(float(value), 0.5):%Y-%m-%d %H:%M:%S}"
            return kind, value
        if kind == "b" and value:
            return "boolean", "true" if value == "1" else "false"
        text = (
            strings[int(value)] if kind == "s" and value else value or _text(cell, "t")
        )
        return ("error" if kind == "e" else "text", text) if text else _EMPTY

    relationships = _find_elements(parts["xl/_rels/workbook.xml.rels"], "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    for sheet in _find_elements(parts["xl/workbook.xml"], "sheet"):
        part = parts["xl/" + targets[sheet.getAttribute("r:id")].removeprefix("/xl/")]
        raw_rows = (
            enumerate(_find_elements(row, "c"), 1)
            for row in _find_elements(part, "row")
        )
        rows = [
            {_column(c, n): parse_cell(c) for n, c in row if parse_cell(c) != _EMPTY}
            for row in raw_rows
        ]
        columns = range(
            1, 1 + max((column for row in rows for column in row), default=0)
        )
        records = [
            [row.get(column, _EMPTY) for column in columns] for row in rows if row
        ]
        yield sheet.getAttribute("name"), records


def _format_cell(kind, text):
    if kind == "percent":
        return f"{float(text) * 100:.13f}%"
    return {"date": "a date", "boolean": "yes or no"}.get(kind, text)


@dataclass
class Workbook(File):
    delivery_id: int

    def __post_init__(self):
        super().__post_init__()
        self.is_export = self.folder == "weekly/performance" and "ASIN" in self.headers

    @cached_property
    def sheets(self):
        """``(name, records)`` for each sheet, where each cell is a ``(type, text)`` pair."""
        if not (self.is_data and self.is_workbook):
            return []
        try:
            return list(_parse_sheets(ZipFile(io.BytesIO(self.file_bytes or b""))))
        except (BadZipFile, ExpatError, KeyError):
            return []

    @cached_property
    def with_ids(self):
        sheets = (records for _, records in self.sheets)
        return next(
            (records for records in sheets if records and _ID in records[0]), None
        )

    def _records(self):
        return self.with_ids and [
            [_format_cell(*cell) for cell in record] for record in self.with_ids
        ]
