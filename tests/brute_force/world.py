"""In-memory test dataset and math helpers shared by the brute-force reference queries."""

import statistics
from collections import defaultdict
from fractions import Fraction
from functools import cache

from tests.brute_force.parsing import File
from tests.support import load_table

CRITICAL_METRICS = (
    "Ordered_Revenue",
    "Ordered_Units",
    "Glance_Views",
    "Net_PPM",
    "Average_Selling_Price",
)
WOW_COLUMNS = ("revenue_wow", "units_wow", "glance_views_wow", "net_ppm_wow", "asp_wow")


class ReferenceDataset:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.files = [File(**row) for row in self.table("drop_files")]
        self.loadable = [file for file in self.files if file.headers]
        self.exports = [file for file in self.loadable if file.is_export]
        self.feeds = [file for file in self.loadable if not file.is_export]
        self.aliases = {
            r["source_name"]: r["metric_name"] for r in self.table("metric_aliases")
        }
        self.feed_aliases = self.table("feed_aliases")
        self.list_lines = [row for row in self.table("watch_lists") if row["asin"]]
        self.listed = {row["asin"] for row in self.list_lines}

    def table(self, name):
        return load_table(self.data_dir, name)

    def is_watched(self, asin):
        return asin in self.listed or not self.listed


@cache
def world_of(data_dir):
    return ReferenceDataset(data_dir)


def group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def select_columns(row, *columns):
    return {column: row[column] for column in columns}


def mean(numbers):
    return statistics.fmean(numbers) if numbers else None


def snap_to_zero(value):
    return 0.0 if value is not None and abs(value) <= 1e-9 else value


def change(current, previous):
    return (
        None
        if current is None or not previous
        else (current - previous) / abs(previous)
    )


def percentage(part, total):
    return 100 * part / total if total else 0.0


def percentile(numbers, percent):
    ordered = sorted(numbers)
    position = Fraction(percent, 100) * (len(numbers) - 1)
    index = int(position)
    fraction = position - int(position)
    return (
        ordered[index] + float(fraction) * (ordered[index + 1] - ordered[index])
        if fraction
        else ordered[index]
    )


def margin_status(value):
    if value is None:
        return "N/A"
    return "RED" if value < 0.05 else "AMBER" if value < 0.15 else "GREEN"
