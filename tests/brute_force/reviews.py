import statistics
from collections import Counter
from datetime import timedelta

from tests.brute_force import insights, reshaping
from tests.brute_force.workbooks import Workbook
from tests.brute_force.world import (
    WOW_COLUMNS,
    CRITICAL_METRICS,
    change,
    group_by,
    margin_status,
    mean,
    percentage,
    percentile,
    select_columns,
    snap_to_zero,
    values,
)

PRECOMPUTED_WOW_METRICS = (
    "Revenue_WoW",
    "Units_WoW",
    "GlanceViews_WoW",
    "NetPPM_WoW",
    "ASP_WoW",
)
RATE_METRICS = "PPM Contribution_Margin Fill_Rate_Sourceable Vendor_Confirmation_Rate SoROOS_Pct".split()
# (red, amber) status thresholds for each measure.
THRESHOLDS = {
    "net_ppm": (0.05, 0.15),
    "ppm": (0, 0.1),
    "contribution_margin": (-0.1, 0.05),
    "fill_rate_sourceable": (0.7, 0.9),
    "vendor_confirmation_rate": (0.7, 0.9),
    "soroos_pct": (0.2, 0.1),
    "revenue_wow": (-0.2, -0.1),
    "units_wow": (-0.2, -0.1),
    "glance_views_wow": (-0.25, -0.1),
}


def _get_watch_list_vendors(world):
    vendors = {}
    for row in sorted(world.table("vendor_map"), key=lambda row: row["line_no"]):
        for entry in world.list_lines:
            if (
                row["vendor_name"]
                and row["vendor_name"].lower() in entry["source_file"].lower()
            ):
                vendors.setdefault(entry["asin"], row["vendor_code"])
    return vendors


def _get_current_values(world):
    versions_by_key = group_by(
        world.table("metric_history"), "asin", "metric_name", "week_year", "week_number"
    )
    return {
        key: max(
            (r["processed_timestamp"], r["source_file"], r["metric_value"])
            for r in group
        )[2]
        for key, group in versions_by_key.items()
    }


def weekly_transform(world, files=None, metrics=CRITICAL_METRICS):
    mtime_by_path = {
        file.file_path: file.modified_at for file in files or world.exports
    }
    rows = sorted(
        reshaping.unpivot_weeks(world, (*metrics, *PRECOMPUTED_WOW_METRICS), files),
        key=lambda row: (
            mtime_by_path[row["file_path"]],
            row["file_path"],
            row["row_no"],
        ),
    )
    latest_rows = {
        (r["asin"], r["week_start"]): r for r in rows if world.is_watched(r["asin"])
    }
    vendors, history, window = (
        _get_watch_list_vendors(world),
        _get_current_values(world),
        [],
    )
    for (asin, week_start), row in sorted(latest_rows.items()):
        window = [r for r in window[-3:] if r["asin"] == asin] + [row]
        revenues = values(window, "ordered_revenue")
        result = select_columns(
            row, "asin", "week_start", "file_path", *map(str.lower, metrics)
        ) | {
            "vendor_code": vendors.get(asin),
            "revenue_l4w": snap_to_zero(sum(revenues)) if revenues else None,
            "net_ppm_l4w": snap_to_zero(mean(values(window, "net_ppm"))),
        }
        previous_week = week_start - timedelta(7)
        for metric, column, wow_metric in zip(
            CRITICAL_METRICS, WOW_COLUMNS, PRECOMPUTED_WOW_METRICS, strict=True
        ):
            previous = latest_rows.get((asin, previous_week), {}).get(metric.lower())
            if previous is None:
                previous = history.get((asin, metric, *previous_week.isocalendar()[:2]))
            precomputed = row[wow_metric.lower()]
            result[column] = snap_to_zero(
                change(row[metric.lower()], previous)
                if precomputed is None
                else precomputed
            )
        yield result


def _iter_reports(world, metrics=CRITICAL_METRICS):
    for (week_start,), week_rows in group_by(
        weekly_transform(world, None, metrics), "week_start"
    ).items():
        yield {
            "week_start": week_start,
            "scope": "portfolio",
            "vendor_code": "ALL",
        }, week_rows
        for (vendor,), rows in group_by(week_rows, "vendor_code").items():
            if vendor is not None:
                yield {
                    "week_start": week_start,
                    "scope": "vendor",
                    "vendor_code": vendor,
                }, rows


def _rank_issues(rows):
    issues = [
        select_columns(r, "asin", "file_path") | issue
        for r in rows
        for issue in insights.detect_issues(r)
    ]
    return sorted(issues, key=lambda issue: (-issue["impact_score"], issue["asin"]))


def weekly_review(world):
    for report, rows in _iter_reports(world):
        issues = _rank_issues(rows)
        top_issue = issues[0] if issues else {}
        yield report | {
            "products": len(rows),
            "revenue": sum(values(rows, "ordered_revenue")),
            "units": sum(values(rows, "ordered_units")),
            "mean_net_ppm": mean(values(rows, "net_ppm")),
            "red_margins": sum(margin < 0.05 for margin in values(rows, "net_ppm")),
            "issues": len(issues),
            "top_asin": top_issue.get("asin"),
            "top_metric": top_issue.get("metric"),
            "top_score": top_issue.get("impact_score"),
        }


def incremental_review(world):
    for report, rows in _iter_reports(world):
        for rank, issue in enumerate(_rank_issues(rows)[:3], 1):
            yield report | issue | {"issue_rank": rank}


def latest_export_review(world):
    latest_files = sorted(
        world.exports, key=lambda file: (file.modified_at, file.file_path)
    )[-1:]
    columns = (
        "asin",
        "week_start",
        "file_path",
        "vendor_code",
        "ordered_revenue",
        "net_ppm",
    )
    for week_rows in group_by(
        weekly_transform(world, latest_files), "week_start"
    ).values():
        for row in week_rows:
            top_issue = next(iter(insights.detect_issues(row)), {})
            vs_portfolio = change(
                row["ordered_revenue"],
                snap_to_zero(mean(values(week_rows, "ordered_revenue"))),
            )
            has_nulls = None in (row["ordered_revenue"], row["ordered_units"])
            yield select_columns(row, *columns, "revenue_wow") | {
                "net_ppm_rag": margin_status(row["net_ppm"]),
                "data_quality_flag": "ISSUE" if has_nulls else "OK",
                "revenue_vs_portfolio": (
                    None if vs_portfolio is None else 100 * vs_portfolio
                ),
                "top_metric": top_issue.get("metric"),
                "impact_score": top_issue.get("impact_score", 0.0),
            }


def corrected_export_review(world):
    workbooks = (Workbook(**row) for row in world.table("workbook_files"))
    sorted_workbooks = sorted(
        workbooks, key=lambda wb: (wb.modified_at, wb.delivery_id)
    )
    latest_by_path = {wb.file_path: wb for wb in sorted_workbooks if wb.is_export}
    columns = (
        "asin",
        "week_start",
        "file_path",
        "vendor_code",
        "revenue_wow",
        "revenue_l4w",
    )
    for row in weekly_transform(world, list(latest_by_path.values())):
        top_issue = next(iter(insights.detect_issues(row)), {})
        yield select_columns(row, *columns, *map(str.lower, CRITICAL_METRICS)) | {
            "delivery_id": latest_by_path[row["file_path"]].delivery_id,
            "top_metric": top_issue.get("metric"),
            "impact_score": top_issue.get("impact_score", 0.0),
        }


def _iter_findings(rows, asin_counts):
    def get_rounded_values(measure):
        return [round(value, 9) for value in values(rows, measure)]

    for measure, (red, amber) in THRESHOLDS.items():
        sign = 1 if red < amber else -1
        status_counts = Counter(
            (
                "RED"
                if sign * v < sign * red
                else "AMBER" if sign * v < sign * amber else "GREEN"
            )
            for v in get_rounded_values(measure)
        )
        status_counts["N/A"] = len(rows) - status_counts.total()
        for status in ("RED", "AMBER", "GREEN", "N/A"):
            yield "status", measure, status, status_counts[status], len(
                rows
            ), None, None
    for measure in map(str.lower, CRITICAL_METRICS):
        if samples := get_rounded_values(measure):
            q1 = percentile(samples, 25)
            q3 = percentile(samples, 75)
            fence_offset = 1.5 * (q3 - q1)
            lower, upper = round(q1 - fence_offset, 9), round(q3 + fence_offset, 9)
            iqr_outliers = sum(not lower <= value <= upper for value in samples)
            yield "outliers", measure, "iqr", iqr_outliers, len(samples), lower, upper
            avg, stddev = mean(samples), len(samples) > 2 and statistics.stdev(samples)
            z_outliers = sum(
                round(abs(value - avg) / stddev, 9) > 3 for value in samples if stddev
            )
            yield "outliers", measure, "zscore", z_outliers, len(samples), None, None
    for measure in ("ordered_revenue", "ordered_units", "glance_views"):
        nulls = (
            0
            if measure == "glance_views"
            else len(rows) - len(get_rounded_values(measure))
        )
        yield "quality", measure, "null_values", nulls, len(rows), None, None
        negatives = sum(value < 0 for value in get_rounded_values(measure))
        yield "quality", measure, "negative_values", negatives, len(rows), None, None
    duplicates = sum(asin_counts[row["file_path"], row["asin"]] - 1 for row in rows)
    yield "quality", "asin", "duplicate_asins", duplicates, None, None, None


def review_findings(world):
    asin_counts = Counter(
        (f.file_path, asin) for f in world.exports for _, asin, _ in f.product_rows
    )
    for report, rows in _iter_reports(world, (*CRITICAL_METRICS, *RATE_METRICS)):
        for section, measure, finding, count, total, lower, upper in _iter_findings(
            rows, asin_counts
        ):
            if count or section != "quality":
                yield report | {
                    "section": section,
                    "measure": measure,
                    "finding": finding,
                    "finding_count": count,
                    "finding_percentage": total and percentage(count, total),
                    "lower_bound": lower,
                    "upper_bound": upper,
                }


def _reconcile_amounts(world, file, week_start, column, source_paths):
    sums = dict.fromkeys(("unlisted", "repeated", "superseded", "published"), 0.0)
    last_row_nos = {asin: row_no for row_no, asin, _ in file.product_rows}
    for row_no, asin, row in file.product_rows:
        rules = {
            "unlisted": not world.is_watched(asin),
            "repeated": row_no < last_row_nos[asin],
            "superseded": source_paths.get((asin, week_start)) != file.file_path,
            "published": True,
        }
        sums[next(filter(rules.get, rules))] += file.value(row, column) or 0
    totals = [
        file.value(row, column) for row in file.rows if not file.static(row, "ASIN")
    ]
    stated_total = totals[-1] if totals else None
    delivered = sum(sums.values())
    gap = None if stated_total is None else stated_total - delivered
    amounts = sums | {
        "stated_total": stated_total,
        "delivered": delivered,
        "totals_gap": gap,
    }
    return {name: amount and round(amount, 6) for name, amount in amounts.items()}


def review_reconciliation(world):
    source_paths = {
        (r["asin"], r["week_start"]): r["file_path"] for r in weekly_transform(world)
    }
    for file in world.exports:
        for week_start in set(file.mondays) - {None}:
            for metric, column in reshaping.get_week_columns(
                world, file, week_start
            ).items():
                if metric in CRITICAL_METRICS[:3]:
                    key = {
                        "file_path": file.file_path,
                        "week_start": week_start,
                        "metric": metric,
                    }
                    yield key | _reconcile_amounts(
                        world, file, week_start, column, source_paths
                    )


def run_lineage(world):
    for file in world.exports:
        rows_processed = sum(world.is_watched(asin) for _, asin, _ in file.product_rows)
        decoded_count = sum(header.kind != "undecoded" for header in file.decoded)
        for week_start in set(file.mondays) - {None} if rows_processed else ():
            yield {
                "file_path": file.file_path,
                "week_year": week_start.isocalendar().year,
                "week_number": week_start.isocalendar().week,
                "rows_processed": rows_processed,
                "parse_success_rate": percentage(decoded_count, len(file.headers)),
            }
