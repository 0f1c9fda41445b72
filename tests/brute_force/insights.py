import math

from tests.brute_force.world import (
    WOW_COLUMNS,
    CRITICAL_METRICS,
    change,
    group_by,
    mean,
    percentile,
    select_columns,
    snap_to_zero,
    values,
)

WEIGHTS = (10, 8, 4, 7, 6)
PLAYBOOKS = dict(
    zip(
        CRITICAL_METRICS,
        ("revenue", "units", "traffic", "profitability", "stable"),
        strict=True,
    )
)


def detect_issues(row):
    """Return the issues for a row with week-over-week changes, highest impact score first."""
    issues = []
    for metric, column, weight in zip(
        CRITICAL_METRICS, WOW_COLUMNS, WEIGHTS, strict=True
    ):
        value = row[metric.lower()]
        delta = row[column] or 0
        raw_score = 100 * abs(delta) * weight * (0.5 if delta > 0 else 1)
        score = math.floor(raw_score * 1e6 + 0.5) / 1e6
        if value is not None and (score > 10 or metric == "Net_PPM" and value < 0.15):
            issue = {
                "metric": metric,
                "current_value": value,
                "percentage_change": row[column],
            }
            issues.append(issue | {"impact_score": score})
    return sorted(issues, key=lambda issue: -issue["impact_score"])


def _compute_row_changes(world):
    rows = [row for row in world.table("weekly_metrics") if row["asin"] is not None]
    for series in group_by(rows, "asin").values():
        series.sort(
            key=lambda row: (row["week_year"], row["week_number"], row["row_id"])
        )
        for prev, row in zip([{}, *series], series, strict=False):
            columns = zip(map(str.lower, CRITICAL_METRICS), WOW_COLUMNS, strict=True)
            yield row | {
                name: change(row[column], prev.get(column)) for column, name in columns
            }


def _classify_message(issue):
    delta = round(issue["percentage_change"] or 0, 9)
    value = issue["current_value"]
    drops = {"severe_drop": delta < -0.15, "moderate_drop": delta < -0.05}
    traffic = {
        "severe_drop": delta < -0.2,
        "moderate_drop": delta < -0.1,
        "spike": delta > 0.2,
    }
    classes = {
        "Ordered_Revenue": drops | {"growth": delta > 0.05, "stable": True},
        "Ordered_Units": drops | {"normal": True},
        "Glance_Views": traffic | {"normal": True},
        "Net_PPM": {
            "critical": value < 0.05,
            "pressure": value < 0.15,
            "healthy": True,
        },
    }.get(
        issue["metric"],
        {"decreased": delta < -0.1, "increased": delta > 0.1, "stable": True},
    )
    return next(name for name, applies in classes.items() if applies)


def issue_commentary(world):
    for row in _compute_row_changes(world):
        for issue in detect_issues(row):
            yield select_columns(row | issue, "row_id", "metric", "asin") | {
                "message_class": _classify_message(issue),
                "playbook": PLAYBOOKS[issue["metric"]],
            }


def row_insights(world):
    for row in _compute_row_changes(world):
        top_issue = next(iter(detect_issues(row)), {})
        yield select_columns(row, "row_id", "asin") | {
            "priority_rank": "#1" if top_issue else "",
            "top_metric": top_issue.get("metric"),
            "impact_score": top_issue.get("impact_score", 0.0),
        }


def enhanced_insights(world):
    for week_rows in group_by(
        _compute_row_changes(world), "week_year", "week_number"
    ).values():
        revenues = values(week_rows, "ordered_revenue")
        p10, p90 = (percentile(revenues or [0], level) for level in (10, 90))
        for vendor_rows in group_by(week_rows, "vendor_code").values():
            means = snap_to_zero(
                mean(values(vendor_rows, "ordered_revenue"))
            ), snap_to_zero(mean(revenues))
            for row in vendor_rows:
                revenue = row["ordered_revenue"]
                ratios = (
                    row["revenue_wow"],
                    *(change(revenue, average) for average in means),
                )
                trend, vs_vendor, vs_portfolio = (
                    round(ratio or 0, 9) for ratio in ratios
                )
                notes = {
                    "improving": trend > 0.05,
                    "declining": trend < -0.05,
                    "above_vendor": vs_vendor > 0.1,
                    "below_vendor": vs_vendor < -0.1,
                    "above_portfolio": vs_portfolio > 0.2,
                    "below_portfolio": vs_portfolio < -0.2,
                    "top_decile": revenue is not None and revenue >= p90,
                    "bottom_decile": revenue is not None and revenue <= p10,
                }
                codes = "; ".join(name for name, applies in notes.items() if applies)
                yield select_columns(row, "row_id", "asin") | {
                    "note_codes": codes or "none"
                }
