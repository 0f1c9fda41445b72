"""Tests for source readers using real folders and workbooks with synthetic data."""

import io
from zipfile import ZipFile

import pytest
from shelfpulse.frames import MissingColumns, with_columns
from shelfpulse.operators.exports import add_column_layout, unpivot_weeks
from shelfpulse.plans.intake import scan_workbooks
from shelfpulse.sources import vocabulary
from shelfpulse.sources.folders import read_folder
from shelfpulse.sources.sheets import (
    IS_EXPORT,
    manifest,
    read_sheets,
    get_rejected_files,
    explode_sheet_cells,
    explode_sheet_rows,
)
from shelfpulse.sources.tables import read_table
from shelfpulse.sources.workbooks import read_all_formats, read_workbooks
from tests.support import (
    make_files_df,
    rows_of,
    write_table,
)


@pytest.fixture
def workbook():
    """Return XLSX bytes with a realistic layout: shared strings, styles and sparse rows."""
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    parts = {
        "workbook.xml": (
            '<sheets><sheet name="Data" r:id="b"/><sheet name="Notes" r:id="a"/></sheets>'
        ),
        "_rels/workbook.xml.rels": (
            '<Relationship Id="a" Target="/xl/one.xml"/><Relationship Id="b" Target="two.xml"/>'
        ),
        "sharedStrings.xml": (
            "<si><t>ASIN</t></si><si><r><t>Net PPM</t></r><r><t>(Week 5 )(%)</t></r></si>"
        ),
        "styles.xml": (
            '<numFmts><numFmt numFmtId="164" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>'
            '<cellXfs><xf/><xf numFmtId="10"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs>'
        ),
        "one.xml": '<sheetData><row><c t="b"><v>1</v></c></row></sheetData>',
        "two.xml": (
            '<sheetData><row><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row><row/>'
            '<row><c r="A3" t="str"><f>X</f><v>B000000001</v></c><c r="C3" s="1"><v>1.15</v></c>'
            '<c s="2"><v>46023</v></c><c s="3"><v>2.5</v></c></row></sheetData>'
        ),
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(
                f"xl/{name}",
                f'<part xmlns="urn:sheet" xmlns:r="{relationships_ns}">{xml}</part>',
            )
    return buffer.getvalue()


def test_workbook_and_csv_exports_produce_identical_rows(spark, workbook):
    contents = {
        "a-2026.xlsx": workbook,
        "b-2026.csv": "ASIN,Net PPM(Week 5 )(%)\nB000000001,115%\n",
        "cut.xlsx": workbook[:200],
        "unreadable.xls": None,
    }
    sheets_df = read_all_formats(
        make_files_df(
            spark,
            {f"weekly/performance/{name}": data for name, data in contents.items()},
        )
    )
    statuses = [
        row.status for row in manifest(sheets_df).orderBy("file_path").collect()
    ]
    assert statuses == ["loaded", "loaded", "unsupported", "unsupported"]
    weekly_df = unpivot_weeks(
        add_column_layout(
            sheets_df.filter(IS_EXPORT), vocabulary.DEFAULT_METRIC_ALIASES
        )
    )
    workbook_row, csv_row = weekly_df.drop("file_path").collect()
    assert workbook_row == csv_row
    assert csv_row.net_ppm == 1.15


def test_scan_workbooks_preserves_cell_types_and_raw_values(spark, workbook, tmp_path):
    files_df = make_files_df(spark, {"weekly/performance/a.xlsx": workbook})
    cells_df = scan_workbooks(files_df, str(tmp_path)).orderBy("column_no")
    assert cells_df.select(
        "cell_type", "raw_value", "number_value", "is_export"
    ).collect() == [
        ("text", "B000000001", None, True),
        ("empty", "", None, True),
        ("percent", "1.15", 1.15, True),
        ("date", "2026-01-01 00:00:00", None, True),
        ("number", "2.5", 2.5, True),
    ]


def test_read_folder_includes_nested_underscored_hidden_and_empty_files(
    spark, tmp_path
):
    root = tmp_path / "drop zone"
    loaded_paths = [
        "top.csv",
        "a/b c/d (copy).csv",
        "a/_orders 1.csv",
        "a/b/c/d/_deep.csv",
        "_old/b.csv",
    ]
    contents = {path: f"id\n{path}\n".encode() for path in loaded_paths}
    contents |= {"a/empty.csv": b"", ".hidden.csv": b"x"}
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    files_df = read_folder(spark, root)
    assert {row.file_path: row.file_bytes for row in files_df.collect()} == contents
    statuses = {
        row.file_path: row.status for row in manifest(read_sheets(files_df)).collect()
    }
    not_loaded_statuses = {"a/empty.csv": "empty", ".hidden.csv": "skipped"}
    assert statuses == dict.fromkeys(loaded_paths, "loaded") | not_loaded_statuses
    assert read_folder(spark, root / "top.csv").first().file_path == "top.csv"


def test_explicit_dialect_overrides_detected_dialect(spark):
    files_df = make_files_df(spark, {"a.csv": "x,y,z;é\n1;2\n", "b.csv": b"x;\xe9\n"})

    def read_headers(**dialect):
        return [
            row.headers
            for row in read_sheets(files_df, **dialect).orderBy("file_path").collect()
        ]

    assert read_headers() == [["x", "y", "z;é"], ["x", "é"]]
    assert read_headers(delimiter="semicolon", encoding="latin-1") == [
        ["x,y,z", "Ã©"],
        ["x", "é"],
    ]
    assert read_headers(encoding="utf-8") == [["x", "y", "z;é"], None]


def test_large_csv_is_read_with_detected_dialect(spark, tmp_path):
    (tmp_path / "big.csv").write_bytes(
        'ASIN;Title\nB1;"Café; ""x"""\n'.encode("latin-1")
    )
    parts_df = read_sheets(read_folder(spark, tmp_path / "big.csv", part_bytes=8))
    assert [row.cells for row in explode_sheet_rows(parts_df).collect()] == [
        ["B1", 'Café; "x"']
    ]


def test_read_table_rejects_missing_schema_columns(spark, tmp_path):
    write_table(tmp_path, "watch_lists", [], file_name="raw_sales")
    with pytest.raises(MissingColumns, match="ordered_revenue"):
        read_table(spark, tmp_path, "raw_sales")


def test_large_metric_alias_table_is_not_truncated(spark):
    aliases_df = spark.range(12_000).selectExpr(
        "'T' || id AS source_name", "'M' || id AS metric_name"
    )
    sheets_df = read_sheets(
        make_files_df(spark, {"a-2026.csv": "ASIN,T11999(Week 5 )\n"})
    )
    (sheet,) = add_column_layout(
        sheets_df, vocabulary.collect_metric_aliases(aliases_df)
    ).collect()
    assert sheet.layout[1].metric_name == "M11999"
