import re
from datetime import datetime, time

from tests.brute_force.parsing import call_or_none, number
from tests.brute_force.world import (
    CRITICAL_METRICS,
    change,
    group_by,
    mean,
    select_columns,
    values,
)

AMOUNT_COLUMNS = ("ordered_revenue", "ordered_units", "ccogs", "promotional_rebates")
UNPIVOTED_METRICS = (
    *CRITICAL_METRICS,
    *"PPM Contribution_Margin Fill_Rate_Sourceable Vendor_Confirmation_Rate SoROOS_Pct".split(),
    *"Cost_Price Deal_GMS Net_Receipts_Revenue Net_Receipts_Units".split(),
)
DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d": "%Y-%m-%dT%H:%M:%S",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
}


def _iter_export_cells(world):
    for file in world.exports:
        for row_no, row in enumerate(file.rows, 1):
            for column in range(len(row)):
                key = {
                    "file_path": file.file_path,
                    "row_no": row_no,
                    "column_no": column + 1,
                }
                yield key, file, row, column


def clean_numeric(world):
    for key, file, row, column in _iter_export_cells(world):
        if file.decoded[column].is_metric:
            yield key | {"raw_value": row[column], "parsed_number": number(row[column])}


def percent_rescale(world):
    for key, file, row, i in _iter_export_cells(world):
        if file.decoded[i].unit == "%":
            yield key | {
                "fraction": file.value(row, i),
                "column_rescaled": file.in_points[i],
            }


def get_week_columns(world, file, week_start):
    metric_columns = {}
    for column, header in enumerate(file.decoded):
        if file.mondays[column] == week_start or header.kind in (
            "t12m",
            "month",
            "quarter",
        ):
            metric_columns.setdefault(header.metric(world.aliases), column)
    return metric_columns


def unpivot_weeks(world, metrics=UNPIVOTED_METRICS, files=None):
    for file in world.exports if files is None else files:
        for week_start in set(file.mondays) - {None}:
            metric_columns = get_week_columns(world, file, week_start)
            for row_no, asin, row in file.product_rows:
                parsed = {
                    metric: file.value(row, i) for metric, i in metric_columns.items()
                }
                yield {metric.lower(): parsed.get(metric) for metric in metrics} | {
                    "file_path": file.file_path,
                    "row_no": row_no,
                    "week_start": week_start,
                    "asin": asin,
                    "brand_name": file.static(row, "Brand Name"),
                    "sku": file.static(row, "SKU"),
                    "product_title": file.static(row, "Product Title"),
                }


def select_week(world):
    for file in world.exports:
        max_week = max((h.week for h in file.decoded if h.kind == "week"), default=None)
        metric_columns = {}
        for column, header in enumerate(file.decoded):
            if header.is_metric and header.week in (None, max_week):
                metric_columns.setdefault(header.metric(world.aliases), column)
        for row_no, asin, row in file.product_rows:
            for metric, column in metric_columns.items():
                yield {
                    "file_path": file.file_path,
                    "row_no": row_no,
                    "metric_name": metric,
                    "asin": asin,
                    "week_number": max_week,
                    "metric_value": file.value(row, column),
                }


def _matches(world, file):
    candidates = []
    for alias in world.feed_aliases:
        target = alias["target_column"]
        source_name = alias["source_name"].strip().lower()
        for column, header in enumerate(file.headers):
            key = header.strip().lower()
            if source_name in key and not (target in AMOUNT_COLUMNS and "%" in key):
                candidates.append(
                    (target, (key != source_name, alias["alias_rank"], column))
                )
    return dict(sorted(candidates, reverse=True))


def canonical_columns(world):
    for file in world.feeds:
        for target, (is_partial_match, rank, column) in _matches(world, file).items():
            yield {
                "file_path": file.file_path,
                "target_column": target,
                "column_no": column + 1,
                "raw_header": file.headers[column],
                "alias_rank": rank,
                "is_exact": not is_partial_match,
            }


def _parse_timestamp(cell):
    fmt = next(
        (f for pattern, f in DATE_FORMATS.items() if re.fullmatch(pattern, cell)), None
    )
    return call_or_none(datetime.strptime, cell, fmt) if fmt else None


def _infer_row_dates(file):
    for column, header in enumerate(file.headers):
        if re.search("date|snapshot|period|day|week", header.lower()):
            if file.decoded[column].is_metric:
                continue
            if any(dates := [_parse_timestamp(row[column]) for row in file.rows]):
                return dates, "column"
            break
    if file.named_date:
        return [datetime.combine(file.named_date, time())] * len(file.rows), "name"
    return [file.modified_at] * len(file.rows), "modified"


def snapshot_dates(world):
    for file in world.feeds:
        dates, source = _infer_row_dates(file)
        for row_no, snapshot_date in enumerate(dates, 1):
            key = {"file_path": file.file_path, "row_no": row_no}
            yield key | {"snapshot_date": snapshot_date, "date_source": source}


def normalize_products(world):
    for file in world.feeds:
        matches, dates = _matches(world, file), _infer_row_dates(file)[0]
        for row_no, row in enumerate(file.rows, 1):
            cells = {target: row[column] for target, (_, _, column) in matches.items()}
            amounts = {
                name: number(cells.get(name, "")) or 0.0 for name in AMOUNT_COLUMNS
            }
            if cells.get("asin") != "":
                yield amounts | {
                    "file_path": file.file_path,
                    "row_no": row_no,
                    "asin": cells.get("asin", ""),
                    "sku": cells.get("sku", cells.get("asin", "")),
                    "snapshot_date": dates[row_no - 1],
                    "product_title": cells.get("product_title", ""),
                    "ordered_units": int(amounts["ordered_units"]),
                }


def daily_report_scan(world):
    for file in (file for file in world.files if file.is_daily):
        row_prefixes = [[cell.lower() for cell in row[:3]] for row in file.rows]
        header_index = call_or_none(
            row_prefixes.index, ["period", "merchant type", "metric type"]
        )
        for row in [] if header_index is None else file.rows[header_index + 1 :]:
            if len(row) < 3 or row[2] not in (
                "NET_OPS",
                "NET_UNITS",
                "NET_GMS",
                "NET_SPOT_CP",
            ):
                continue
            for column, header in enumerate(file.rows[header_index]):
                if report_date := call_or_none(
                    datetime.strptime, header, "%a %b %d %Y"
                ):
                    yield {
                        "file_path": file.file_path,
                        "period_label": row[0],
                        "merchant_type": row[1],
                        "metric_type": row[2],
                        "report_date": report_date.date(),
                        "amount": number(row[column]) if column < len(row) else None,
                    }


def _get_amounts(cells, period, metric_type):
    period_cells = [c for c in cells if c["period_label"].startswith(period)]
    return values(
        [cell for cell in period_cells if cell["metric_type"] == metric_type], "amount"
    )


def normalize_daily(world):
    cells = [
        cell
        for cell in daily_report_scan(world)
        if cell["period_label"].startswith("Selected period")
        and cell["merchant_type"] == "All"
        and cell["metric_type"] != "NET_GMS"
    ]
    for day_cells in group_by(cells, "file_path", "report_date").values():
        yield select_columns(day_cells[0], "file_path", "report_date") | {
            "ordered_revenue": sum(_get_amounts(day_cells, "", "NET_OPS"), 0.0),
            "ordered_units": int(sum(_get_amounts(day_cells, "", "NET_UNITS"))),
            "ccogs": sum(_get_amounts(day_cells, "", "NET_SPOT_CP"), 0.0),
        }


def daily_year_over_year(world):
    files_by_path = {file.file_path: file for file in world.files}
    groups = group_by(
        daily_report_scan(world), "file_path", "merchant_type", "report_date"
    )
    latest_rows = {}
    for key in sorted(
        groups, key=lambda key: (files_by_path[key[0]].modified_at, key[0])
    ):
        current = _get_amounts(groups[key], "Selected period", "NET_OPS")
        previous = _get_amounts(groups[key], "Previous year", "NET_OPS")
        if current and (vendor := files_by_path[key[0]].vendor):
            latest_rows[vendor, *key[1:]] = {
                "vendor_code": vendor,
                "revenue": sum(current),
                "previous_year_revenue": sum(previous) if previous else None,
                "revenue_yoy": change(sum(current), sum(previous)),
            } | select_columns(
                groups[key][0], "file_path", "merchant_type", "report_date"
            )
    return latest_rows.values()


def dropzone_to_sales(world):
    columns = ("asin", "sku", "snapshot_date", "product_title", *AMOUNT_COLUMNS)
    for row in normalize_products(world):
        yield select_columns(row, *columns) | {"source_file": row["file_path"]}
    for row in normalize_daily(world):
        yield dict.fromkeys(columns, "") | select_columns(row, *AMOUNT_COLUMNS[:3]) | {
            "snapshot_date": datetime.combine(row["report_date"], time()),
            "promotional_rebates": 0.0,
            "source_file": row["file_path"],
        }
    for row in unpivot_weeks(world):
        yield {
            "asin": row["asin"],
            "sku": row["sku"] or row["asin"],
            "snapshot_date": datetime.combine(row["week_start"], time()),
            "product_title": row["product_title"] or row["brand_name"] or "",
            "ordered_revenue": row["ordered_revenue"] or 0.0,
            "ordered_units": int(row["ordered_units"] or 0),
            "ccogs": row["cost_price"] or 0.0,
            "promotional_rebates": row["deal_gms"] or 0.0,
            "source_file": row["file_path"],
        }


def dropzone_profitability(world):
    calendar_by_date = {
        row["calendar_date"]: row for row in world.table("retail_calendar")
    }
    sales_rows = [
        row | calendar_by_date[row["snapshot_date"].date()]
        for row in dropzone_to_sales(world)
        if row["snapshot_date"] and row["snapshot_date"].date() in calendar_by_date
    ]
    group_keys = ("asin", "fiscal_year", "fiscal_week", "fiscal_month")
    weekly_rows = []
    for _, group in sorted(group_by(sales_rows, *group_keys).items()):
        revenue, units, costs, rebates = (
            sum(values(group, column)) for column in AMOUNT_COLUMNS
        )
        net_sales = round(revenue - rebates, 6)
        profit = round(revenue - rebates - costs, 6)
        row = select_columns(group[0], *group_keys) | {
            "product_title": max(values(group, "product_title")),
            "ordered_revenue": round(revenue, 6),
            "ordered_units": units,
            "net_sales": net_sales,
            "ccogs": round(costs, 6),
            "gross_profit": profit,
            "net_ppm": 100 * profit / net_sales if net_sales else None,
        }
        weekly_rows.append(row)
        window = [r for r in weekly_rows[-4:] if r["asin"] == row["asin"]]
        yield row | {
            f"{c}_4w_ma": mean(values(window, c)) for c in ("net_ppm", "ordered_units")
        }
