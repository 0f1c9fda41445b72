"""Tests for overwriting weeks, appending history and writing CSV, including mid-job failures."""

import pytest

from shelfpulse import storage
from shelfpulse.sinks.files import write_csv, write_csv_file
from shelfpulse.sources.tables import read_table
from tests.support import read_csv_report, rows_of


def periods(spark, **values):
    return spark.createDataFrame(
        [(v, period) for period, v in values.items()], ["v", "period"]
    )


def test_write_csv_preserves_cell_values(spark, tmp_path):
    cells = [" padded ", 'a "b", c', "two\nlines"]
    assert (
        write_csv(
            spark.createDataFrame([(c,) for c in cells], ["v"]), f"{tmp_path}/out"
        )
        == 3
    )
    assert [row["v"] for row in read_csv_report(tmp_path / "out")] == cells


def test_write_csv_file_rejects_directory_path(spark, tmp_path):
    with pytest.raises(IsADirectoryError):
        write_csv_file(spark.range(1), str(tmp_path), "id")


def test_write_csv_file_replaces_existing_file_via_rename(spark, tmp_path):
    (tmp_path / "map.csv").write_text("old")
    (tmp_path / "same-file").hardlink_to(tmp_path / "map.csv")
    write_csv_file(spark.range(1), str(tmp_path / "map.csv"), "id")
    contents = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert contents == {"map.csv": "id\n0\n", "same-file": "old"}


def test_encoded_folder_names_do_not_collide(spark):
    names = [
        "a (1).csv",
        "a__1_.csv",
        "東京.csv",
        "大阪.csv",
        "v" * 300,
        "v" * 301,
        "a",
        "A",
        "'",
    ]
    folders = {storage.encode_folder_name(spark, name).lower() for name in names}
    assert len(folders) == len(names)
    assert all(
        folder.replace("-", "").isalnum() and len(folder) < 100 for folder in folders
    )
