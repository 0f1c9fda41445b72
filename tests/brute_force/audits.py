import re
import statistics
from collections import Counter

from tests.brute_force.world import mean, percentage, percentile, snap_to_zero, values

CRITICAL_HEADERS = ("Product GMS", "Net Ordered Units", "Net PPM", "GV", "ASP")
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _headers(files):
    for file in files:
        for column_index, raw_header in enumerate(file.headers):
            column_info = {
                "file_path": file.file_path,
                "column_no": column_index + 1,
                "raw_header": raw_header,
            }
            yield column_info, file, column_index


def header_catalog(dataset):
    for column_info, file, column_index in _headers(dataset.loadable):
        header = file.decoded[column_index]
        yield column_info | {
            "metric_text": header.text,
            "unit": header.unit,
            "period_type": header.kind,
            "period_label": header.label,
            "week_number": header.week,
            "is_percentage": header.unit == "%",
        }


def metric_resolution(dataset):
    for column_info, file, column_index in _headers(dataset.loadable):
        confidence = file.decoded[column_index].confidence(dataset.aliases)
        yield column_info | {
            "metric_name": file.decoded[column_index].metric(dataset.aliases),
            "confidence": confidence,
            "flag_status": {"HIGH": "OK", "ERROR": "ERROR"}.get(confidence, "WARNING"),
        }


def header_audit(dataset):
    unit_prefixes = {
        "$": "currency_",
        "%": "percent_",
        "units": "units_",
        None: "plain_",
    }
    for header, resolution in zip(
        header_catalog(dataset), metric_resolution(dataset), strict=True
    ):
        prefix = unit_prefixes[header["unit"]] if header["period_label"] else ""
        yield header | resolution | {"header_form": prefix + header["period_type"]}


def _get_headers_to_validate(dataset):
    headers_by_path = {
        file.file_path: file.decoded
        for file in dataset.loadable
        if file.is_csv and file.folder in ("weekly/performance", "historical")
    }
    return headers_by_path | {
        "ALL": [header for headers in headers_by_path.values() for header in headers]
    }


def _count_occurrences(dataset, headers, metric_text):
    return sum(
        h.text == metric_text and h.confidence(dataset.aliases) in ("HIGH", "MEDIUM")
        for h in headers
    )


def critical_metric_coverage(dataset):
    for path, headers in _get_headers_to_validate(dataset).items():
        for metric_text in CRITICAL_HEADERS:
            count = _count_occurrences(dataset, headers, metric_text)
            yield {
                "file_path": path,
                "metric_text": metric_text,
                "header_count": count,
                "is_found": count > 0,
            }


def header_validation_report(dataset):
    for path, headers in _get_headers_to_validate(dataset).items():
        confidence_counts = Counter(
            header.confidence(dataset.aliases).lower() for header in headers
        )
        success_rate = percentage(
            len(headers) - confidence_counts["error"], len(headers)
        )
        all_critical_found = all(
            _count_occurrences(dataset, headers, text) for text in CRITICAL_HEADERS
        )
        yield {
            f"{level}_count": confidence_counts[level]
            for level in ("high", "medium", "low", "error")
        } | {
            "file_path": path,
            "total_headers": len(headers),
            "success_rate": success_rate,
            "all_critical_found": all_critical_found,
            "passed": success_rate >= 95 and all_critical_found,
        }


def required_columns_audit(dataset):
    for file in dataset.loadable:
        is_present = "ASIN" in file.headers
        yield {
            "file_path": file.file_path,
            "required_column": "ASIN",
            "is_present": is_present,
            "column_no": file.headers.index("ASIN") + 1 if is_present else None,
        }


def _get_non_missing_cells(file, column_index):
    cells = (row[column_index] for row in file.rows)
    return [
        cell
        for cell in cells
        if cell.lower() not in ("", "n/a", "na", "null", "none", "nan")
    ]


def _parse_numbers(cells):
    is_numeric = all(re.fullmatch(NUMBER_PATTERN, cell.strip()) for cell in cells)
    return [float(cell) for cell in cells] if is_numeric else None


def column_profile(dataset):
    for column_info, file, column_index in _headers(
        file for file in dataset.exports if file.rows
    ):
        cells = _get_non_missing_cells(file, column_index)
        is_text = _parse_numbers(cells) is None
        unique_count = len(set(_parse_numbers(cells) or cells))
        null_count = len(file.rows) - len(cells)
        is_id_column = is_text and "asin" in column_info["raw_header"].lower()
        invalid_id_count = sum(not re.fullmatch("[A-Z0-9]{10}", cell) for cell in cells)
        yield column_info | {
            "column_type": "text" if is_text else "numeric",
            "total_values": len(file.rows),
            "null_count": null_count,
            "unique_count": unique_count,
            "duplicate_count": len(file.rows) - unique_count - bool(null_count),
            "min_length": min(map(len, cells)) if is_text else None,
            "max_length": max(map(len, cells)) if is_text else None,
            "blank_count": sum(cell.isspace() for cell in cells) if is_text else None,
            "invalid_ids": invalid_id_count if is_id_column else None,
        }


def numeric_column_profile(dataset):
    for column_info, file, column_index in _headers(dataset.exports):
        if not (numbers := _parse_numbers(_get_non_missing_cells(file, column_index))):
            continue
        mean_value, stddev = mean(numbers), (
            statistics.stdev(numbers) if numbers[1:] else None
        )
        q1 = percentile(numbers, 25)
        q3 = percentile(numbers, 75)
        lower_bound, upper_bound = round(q1 - 1.5 * (q3 - q1), 9), round(
            q3 + 1.5 * (q3 - q1), 9
        )
        z_scores = [round(abs(x - mean_value) / stddev, 9) for x in numbers if stddev]
        is_amount = re.search("Revenue|GMS|Units", column_info.pop("raw_header"))
        yield column_info | {
            "min_value": min(numbers),
            "max_value": max(numbers),
            "mean_value": snap_to_zero(mean_value),
            "median_value": percentile(numbers, 50),
            "std_value": stddev,
            "outliers_iqr": sum(x < lower_bound or x > upper_bound for x in numbers),
            "outliers_zscore": sum(z_score > 3 for z_score in z_scores),
            "negative_values": sum(x < 0 for x in numbers) if is_amount else None,
        }


def data_quality_report(dataset):
    for file in dataset.exports:
        row_count = len(file.rows)
        null_counts = [
            row_count - len(_get_non_missing_cells(file, i))
            for i in range(len(file.headers))
        ]
        incomplete_critical_columns = [
            header
            for header, null_count in zip(file.headers, null_counts, strict=True)
            if null_count * 10 > row_count
            and ("asin" in header.lower() or re.search("Revenue|Units", header))
        ]
        yield {
            "file_path": file.file_path,
            "row_count": row_count,
            "column_count": len(file.headers),
            "file_size_kb": len(file.file_bytes) / 1024,
            "overall_null_percentage": percentage(
                sum(null_counts), row_count * len(file.headers)
            ),
            "critical_issues_count": len(incomplete_critical_columns),
            "critical_columns": "; ".join(incomplete_critical_columns),
        }


def quality_rollup(dataset):
    file_reports = list(data_quality_report(dataset))
    column_profiles = list(column_profile(dataset))
    summary = {
        "file_count": len(file_reports),
        "total_rows": sum(values(file_reports, "row_count")),
        "total_columns": sum(values(file_reports, "column_count")),
        "mean_rows": mean(values(file_reports, "row_count")),
        "mean_columns": mean(values(file_reports, "column_count")),
        "mean_null_percentage": mean(values(file_reports, "overall_null_percentage")),
        "files_with_issues": sum(
            report["critical_issues_count"] > 0 for report in file_reports
        ),
        "invalid_ids": sum(values(column_profiles, "invalid_ids")),
        "outliers_iqr": sum(values(numeric_column_profile(dataset), "outliers_iqr")),
    }
    for column_type in ("numeric", "text"):
        type_profiles = [
            profile
            for profile in column_profiles
            if profile["column_type"] == column_type
        ]
        null_percentages = [
            percentage(profile["null_count"], profile["total_values"])
            for profile in type_profiles
        ]
        summary |= {
            f"{column_type}_columns": len(type_profiles),
            f"{column_type}_null_percentage": mean(null_percentages),
        }
    return [summary]
