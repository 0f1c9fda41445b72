from itertools import count
from statistics import stdev

from tests.brute_force.world import group_by, mean, select_columns, values


def iterative_anomalies(world):
    columns = ("row_id", "asin", "week_year", "week_number", "ordered_revenue")
    rows = [select_columns(row, *columns) for row in world.table("weekly_metrics")]
    complete_rows = [row for row in rows if None not in row.values()]
    for remaining in group_by(complete_rows, "week_year", "week_number").values():
        for iteration in count(1):
            revenues = values(remaining, "ordered_revenue")
            if len(revenues) < 3 or min(revenues) == max(revenues):
                break
            avg, stddev = mean(revenues), stdev(revenues)
            scored = [
                r | {"z_score": (r["ordered_revenue"] - avg) / stddev}
                for r in remaining
            ]
            remaining = [row for row in scored if abs(round(row["z_score"], 9)) <= 3]
            outliers = [row for row in scored if abs(round(row["z_score"], 9)) > 3]
            yield from (row | {"flagged_round": iteration} for row in outliers)
            if not outliers:
                break
