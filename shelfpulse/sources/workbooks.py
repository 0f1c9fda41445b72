"""Read spreadsheet workbooks, either into the same sheets as CSV deliveries or as typed cells.

The ``sheet`` argument selects a worksheet by exact name or by 1-based tab position.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfpulse import xlsx
from shelfpulse.frames import project, union_sources
from shelfpulse.functions import numbers
from shelfpulse.functions.headers import ID_HEADER
from shelfpulse.functions.sql import case_when, first_position, text
from shelfpulse.sources.sheets import (
    IN_EXPORT_FOLDER,
    get_delivery_columns,
    read_sheets,
    sheets_from_records,
    repartition_files,
)

_RECORDS_TYPE = pa.list_(pa.list_(pa.string()))
_SELECTED_SHEET_TYPE = pa.struct({"records": _RECORDS_TYPE, "lacks_sheet": pa.bool_()})
_TABS_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "texts": _RECORDS_TYPE, "types": _RECORDS_TYPE})
)


def read_workbooks(files: DataFrame, sheet: str | int | None = None) -> DataFrame:
    """Read each file's selected sheet, defaulting to the first with an id column, else the first.

    ``is_sound`` is false for other file formats and for corrupt, encrypted or legacy binary
    workbooks. It is also false if the selected sheet is missing, which ``lacks_sheet`` flags.
    """

    @F.arrow_udf(from_arrow_type(_SELECTED_SHEET_TYPE))
    def parse_workbooks(contents: pa.Array) -> pa.Array:
        def read_selected_sheet(content: bytes | None) -> pa.Array:
            tabs = xlsx.read_tabs(content)
            tab = tabs and xlsx.choose_tab(tabs, sheet, ID_HEADER)
            return pa.array(
                [(tab and tab.shown(), bool(tabs) and not tab)], _SELECTED_SHEET_TYPE
            )

        return pa.concat_arrays(
            [read_selected_sheet(content.as_py()) for content in contents]
        )

    parsed = repartition_files(files).select(
        "*", F.inline(F.array(parse_workbooks(_workbook_bytes())))
    )
    return sheets_from_records(parsed, "lacks_sheet")


def read_all_formats(
    files: DataFrame,
    delimiter: str | None = None,
    encoding: str | None = None,
    sheet: str | int | None = None,
) -> DataFrame:
    """Read CSV, JSON and workbook files; a drop-in replacement for ``read_sheets`` in any job."""
    return union_sources(
        read_sheets(files, delimiter, encoding).where("NOT format <=> 'workbook'"),
        read_workbooks(files, sheet).where("format = 'workbook'"),
    )


def open_workbooks(files: DataFrame) -> DataFrame:
    """Parse each file's ``tabs``, including hidden ones; null unless it is a valid workbook."""

    @F.arrow_udf(from_arrow_type(_TABS_TYPE))
    def parse_workbooks(contents: pa.Array) -> pa.Array:
        tabs_per_file = (xlsx.read_tabs(content.as_py()) for content in contents)
        return pa.concat_arrays(
            [pa.array([tabs], _TABS_TYPE) for tabs in tabs_per_file]
        )

    tabs_evaluated_once = F.explode(F.array(parse_workbooks(_workbook_bytes())))
    return (
        repartition_files(files)
        .withColumn("tabs", tabs_evaluated_once)
        .drop("file_bytes")
    )


def get_rejected_workbooks(
    workbooks: DataFrame, sheet: str | int | None = None
) -> DataFrame:
    """Return a ``reason`` for each ``open_workbooks`` row that is invalid or lacks the selected sheet."""
    matching_tabs = f"filter(tabs.name, (_name, _place) -> {_sheet_filter_sql(sheet, '_name', '_place + 1')})"
    reason = case_when(
        ("NOT format <=> 'workbook'", "'no workbook'"),
        ("size_bytes IS NULL", "'unreadable'"),
        ("tabs.name IS NULL", "'unsupported workbook'"),
        (f"size({matching_tabs}) = 0", "'no such sheet'"),
    )
    with_reason = project(
        workbooks, *get_delivery_columns(workbooks), "file_path", reason=reason
    )
    return with_reason.where("reason IS NOT NULL")


def explode_workbook_cells(
    workbooks: DataFrame, sheet: str | int | None = None
) -> DataFrame:
    """Explode ``open_workbooks`` output to one row per data cell, for all sheets or the selected one.

    ``raw_value`` is the cell's stored text, so 12.5% is ``0.125``. ``number_value`` is its numeric
    value, including for numbers entered as text. ``is_export`` marks the sheet that a review reads
    by default. Sheet, row and column numbers are 1-based and independent of the sheet selection.
    """
    source_columns = (*get_delivery_columns(workbooks), "file_path")
    has_id_column = f"array_contains(get(_tab.texts, 0), {text(ID_HEADER)})"
    export_no = (
        f"if({IN_EXPORT_FOLDER}, {first_position('tabs', '_tab', has_id_column)}, 0)"
    )
    tabs = project(
        workbooks,
        *source_columns,
        "posexplode(tabs) AS (tab_place, tab)",
        export_no=export_no,
    )
    tabs = project(
        tabs.where(_sheet_filter_sql(sheet, "tab.name", "tab_place + 1")),
        *source_columns,
        sheet_no="tab_place + 1",
        sheet_name="tab.name",
        is_export="export_no = tab_place + 1",
        headers="get(tab.texts, 0)",
        records="arrays_zip(tab.texts, tab.types)",
    )
    sheet_columns = (*source_columns, "sheet_no", "sheet_name")
    passthrough_columns = (*sheet_columns, "is_export")
    rows = project(
        tabs, *passthrough_columns, "headers", "posexplode(records) AS (row_no, record)"
    )
    rows = project(
        rows.where("row_no > 0"), *passthrough_columns, "row_no", "headers", "record.*"
    )
    cells = project(
        rows,
        *passthrough_columns,
        "row_no",
        "posexplode(arrays_zip(headers, texts, types))",
    )
    return project(
        cells,
        *sheet_columns,
        row_no="bigint(row_no)",
        column_no="pos + 1",
        raw_header="col.headers",
        cell_type="col.types",
        raw_value="col.texts",
        number_value=case_when(
            ("col.types = 'text'", numbers.parse_number("col.texts")),
            (
                "col.types IN ('number', 'percent')",
                numbers.finite_or_null("try_cast(col.texts AS DOUBLE)"),
            ),
        ),
        is_export="is_export",
    )


def _workbook_bytes() -> Column:
    return F.expr("if(format = 'workbook', file_bytes, NULL)")


def _sheet_filter_sql(
    sheet: str | int | None, name_expr: str, position_expr: str
) -> str:
    if sheet is None:
        return "true"
    return (
        f"{name_expr} = {text(sheet)}"
        if isinstance(sheet, str)
        else f"{position_expr} = {sheet:d}"
    )
