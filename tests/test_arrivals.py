"""Test that copied files are read with their original arrival times, using synthetic data."""

from shelfpulse.sources.folders import read_folder
from tests.support import ARRIVAL_TIME, make_files_df, get_executed_plan, write_files


def test_arrival_times_are_joined_before_reading_content(spark, tmp_path):
    write_files(tmp_path, {"a.csv": "ASIN\nA\n", "stray.csv": "ASIN\nB\n"})
    arrivals_df = make_files_df(spark, {"a.csv": None, "lost.csv": None})
    files_df = read_folder(spark, str(tmp_path), arrivals=arrivals_df)
    assert [tuple(row) for row in files_df.collect()] == [
        ("a.csv", ARRIVAL_TIME, b"ASIN\nA\n", None)
    ]
    assert "Join" not in get_executed_plan(files_df)
