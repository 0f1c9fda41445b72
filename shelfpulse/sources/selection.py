"""Parse the manually maintained selection files: watch lists, vendor map and fiscal calendar."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.frames import MissingColumns, aggregate, with_columns_once, project
from shelfpulse.functions.sql import cell_at, first_position, matches
from shelfpulse.sources.sheets import IS_LOADABLE, explode_sheet_rows
from shelfpulse.sources.tables import SCHEMAS

# Accepted headers for a watch list's id column.
ID_HEADER_PATTERN = r"(?i)\Aasin\z|matched_asin"

IS_WATCH_LIST = f"{IS_LOADABLE} AND exists(headers, _header -> {matches('_header', ID_HEADER_PATTERN)})"


def list_lines(sheets: DataFrame) -> DataFrame:
    """Return ``file_path, row_no, asin`` for every watch list row that has an id."""
    return _columns(sheets.filter(IS_WATCH_LIST), asin=ID_HEADER_PATTERN).filter(
        "asin IS NOT NULL"
    )


def extract_watch_list_products(sheets: DataFrame) -> DataFrame:
    """Return each watch list's distinct ids, with their first row number and occurrence count."""
    rows = list_lines(sheets)
    return aggregate(
        rows, ("file_path", "asin"), first_row_no="min(row_no)", occurrences="count(*)"
    )


def parse_watch_lists(sheets: DataFrame) -> DataFrame:
    """Convert sheets to the ``watch_lists`` table."""
    return project(
        list_lines(sheets),
        source_file="substring_index(file_path, '/', -1)",
        asin="asin",
    )


def parse_vendor_map(sheet: DataFrame) -> DataFrame:
    """Parse a vendor map file into the columns of both ``vendor_map`` and ``vendor_products``.

    A malformed map raises, because reading it as empty would silently unassign every product.
    """
    has_vendor_code = "exists(headers, _header -> lower(_header) = 'vendor_code')"
    if not sheet.filter(f"({IS_LOADABLE} AND {has_vendor_code}) IS NOT TRUE").isEmpty():
        raise MissingColumns(
            "the vendor map is unreadable or lacks the vendor_code column"
        )
    column_names = ("vendor_code", "vendor_name", "asin")
    rows = _columns(sheet, **{name: rf"(?i)\A{name}\z" for name in column_names})
    return rows.filter("vendor_code IS NOT NULL").selectExpr(
        "row_no AS line_no", *column_names
    )


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Read a fiscal calendar from a CSV file with a header row."""
    casts = {
        name: f"CAST({name} AS {dtype})"
        for name, dtype in SCHEMAS["retail_calendar"].items()
    }
    return project(spark.read.csv(path, header=True), **casts)


def _columns(sheets: DataFrame, **patterns: str) -> DataFrame:
    """Extract the leftmost column whose header matches each pattern; empty cells become null."""
    positions = {
        name: first_position("headers", "_header", matches("_header", pattern))
        for name, pattern in patterns.items()
    }
    rows = explode_sheet_rows(with_columns_once(sheets, **positions), *positions)
    cell_exprs = {name: f"nullif({cell_at('cells', name)}, '')" for name in positions}
    return project(rows, "file_path", "row_no", **cell_exprs)
