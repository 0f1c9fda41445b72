"""CLI tests against a synthetic drop zone on the local filesystem."""

import json

import pytest

from shelfpulse import cli
from tests.shop import DELIVERIES, FIRST, SECOND
from tests.support import read_csv_report


@pytest.fixture
def home(spark, tmp_path):
    files = {f"drop/{path}": text for path, text in DELIVERIES.items()} | {
        "lists/Alder-selection.csv": f"asin\n{FIRST}\n",
        "vendor_map.csv": "vendor_code,vendor_name\nV0009,Old\nV0001,Alder\n",
    }
    for path, text in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(text)
    return tmp_path


def run(home, job, *options, output="out"):
    lookup_args = (
        "--watch-lists",
        home / "lists",
        "--vendor-map",
        home / "vendor_map.csv",
    )
    return cli.main(
        [*map(str, (job, home / "drop", "-o", home / output, *lookup_args, *options))]
    )


def read_report(home, name):
    (path,) = (home / "out").glob(f"*/{name}")
    return read_csv_report(path)


def read_table(spark, home, name):
    (path,) = (home / "out").glob(f"*/{name}")
    return spark.read.parquet(str(path))


def test_inventory_and_scan_include_all_files(spark, home):
    assert [run(home, job) for job in ("inventory", "scan")] == [0, 0]
    sizes = dict(
        read_table(spark, home, "files").select("file_path", "size_bytes").collect()
    )
    assert sizes == {path: len(text) for path, text in DELIVERIES.items()}
    assert [
        read_table(spark, home, name).count() for name in ("manifest", "cells")
    ] == [3, 3 * 9 + 2]


def test_totals_audit_reconciles_each_amount(home):
    assert run(home, "audit-totals") == 0
    amounts = {
        (row["week_start"], row["metric"]): row for row in read_report(home, "amounts")
    }
    revenue = amounts["2025-12-08", "Ordered_Revenue"]
    breakdown = [
        revenue[name]
        for name in ("stated_total", "totals_gap", "unlisted", "published")
    ]
    assert (len(amounts), breakdown) == (4, ["230.0", "0.0", "80.0", "150.0"])
    assert len(read_report(home, "rejected_files")) == 2


def test_review_filters_by_vendor_and_week_without_archiving(home):
    options = ("--vendor", "V0001", "--week", 49, "--no-archive", "--write-workbooks")
    assert run(home, "review", *options) == 0
    assert [path.name for path in home.rglob("*.xlsx")] == [
        "2025-12-01_vendor_V0001_1.xlsx"
    ]
    assert not (home / "out" / "history").exists()


def test_review_fails_on_invalid_file(home):
    assert run(home, "review", "--file", "weekly/performance/V0002-W50-no-id.csv") == 2


def test_invalid_settings_fail_before_spark_starts(home, monkeypatch):
    monkeypatch.setattr(cli, "build_session", None)
    (home / "settings.json").write_text(json.dumps({"weights": {"Net_PPM": -1}}))
    assert run(home, "review", "--settings", home / "settings.json") == 2


@pytest.mark.parametrize(
    ("options", "weeks"),
    [((), {FIRST: 2, SECOND: 2, "": 1}), (("--listed-only",), {FIRST: 2})],
)
def test_profit_includes_all_products_unless_listed_only(spark, home, options, weeks):
    """This job treats the file with no ID column as a feed and counts its row under an empty ASIN."""
    assert run(home, "profit", *options) == 0
    (path,) = (home / "out").glob("*/fiscal_week_metrics")
    assert (
        dict(spark.read.parquet(str(path)).groupBy("asin").count().collect()) == weeks
    )
    assert read_report(home, "calendar.csv")[0]["calendar_date"] == "2020-01-01"


def test_profit_uses_custom_fiscal_calendar(spark, home):
    header = "calendar_date,fiscal_year,fiscal_week,fiscal_month,fiscal_quarter"
    (home / "calendar.csv").write_text(f"{header}\n2025-12-01,1999,7,2,1\n")
    assert run(home, "profit", "--calendar", home / "calendar.csv") == 0
    (path,) = (home / "out").glob("*/fiscal_week_metrics")
    assert [row.fiscal_year for row in spark.read.parquet(str(path)).collect()] == [
        1999,
        1999,
    ]


def test_quality_audit_writes_reports(home):
    assert run(home, "audit-quality") == 0
    row_counts = {
        "columns": 9,
        "files": 1,
        "totals": 1,
        "column_types": 2,
        "rejected_files": 2,
    }
    assert {name: len(read_report(home, name)) for name in row_counts} == row_counts


def test_overlap_audit_writes_reports(home):
    assert run(home, "audit-overlap") == 0
    assert read_report(home, "files")[0]["match_percentage"] == "50.0"
    assert read_report(home, "totals")[0]["unique_orphans"] == "1"
    assert read_report(home, "recurring_orphans") == []


def test_header_audit_exit_code_reports_pass_or_fail(home):
    assert run(home, "audit-headers") == 1
    assert {row["raw_header"] for row in read_report(home, "failed_headers")} == {
        "Item",
        "Notes",
    }
    price_headers = ",".join(f"ASP(Week {week} )" for week in range(1, 41))
    (home / "drop/weekly/performance/prices.csv").write_text(f"ASIN,{price_headers}\n")
    assert run(home, "audit-headers") == 0


def test_vendor_map_is_refreshed_in_place(home):
    def refresh_and_read_vendors(*options):
        assert run(home, "refresh-vendors", *options, output="vendor_map.csv") == 0
        return [tuple(row.values()) for row in read_csv_report(home / "vendor_map.csv")]

    expected = [
        ("V0001", "Alder"),
        ("V0002", "V0002"),
        ("V0003", "V0003"),
        ("V0009", "Old"),
    ]
    assert refresh_and_read_vendors() == refresh_and_read_vendors() == expected
    edited_csv = (
        (home / "vendor_map.csv").read_text().replace("V0002,V0002", "V0002,Birch")
    )
    (home / "vendor_map.csv").write_text(edited_csv)
    assert refresh_and_read_vendors()[1] == ("V0002", "Birch")
    assert refresh_and_read_vendors("--discard-names") == [
        (code, code) for code, _ in expected
    ]


@pytest.mark.parametrize(
    "content",
    ['vendor_code,vendor_name\nV0001,"cut', "vendor_code,ASIN\nV0001,B000000001\n"],
)
def test_vendor_map_is_not_overwritten_if_data_would_be_lost(home, content):
    (home / "vendor_map.csv").write_text(content)
    assert run(home, "refresh-vendors", output="vendor_map.csv") == 2
    assert (home / "vendor_map.csv").read_text() == content
