from tests.brute_force.parsing import (
    JsonNumber,
    format_json_cell,
    parse_json_objects,
    number,
)
from tests.brute_force.workbooks import Workbook


def file_inventory(world):
    data_files = [file for file in world.files if file.is_data]
    for file in data_files:
        latest = max(
            (f.modified_at, f.file_path) for f in data_files if f.folder == file.folder
        )
        yield {
            "file_path": file.file_path,
            "file_name": file.name,
            "suffix": file.suffix,
            "size_bytes": None if file.file_bytes is None else len(file.file_bytes),
            "modified_at": file.modified_at,
            "is_latest": file.file_path == latest[1],
            "name_date": file.named_date,
            "name_vendor": file.vendor,
        }


def file_weeks(world):
    for file in (file for file in world.files if file.is_data):
        source = (
            "name"
            if file.named_year
            else None if file.named_week is None else "modified"
        )
        yield {
            "file_path": file.file_path,
            "week_number": file.named_week,
            "week_year": file.year if source else None,
            "year_source": source,
        }


def dialect_profile(world):
    delimiter_names = {",": "comma", ";": "semicolon", "\t": "tab", "|": "pipe"}
    for file in world.files:
        if file.is_csv and file.file_bytes is not None:
            yield {
                "file_path": file.file_path,
                "encoding": "utf-8" if file.is_utf8 else "latin-1",
                "has_bom": file.file_bytes.startswith(b"\xef\xbb\xbf"),
                "delimiter": delimiter_names[file.delimiter],
            }


def ingest_manifest(world):
    for file in world.files:
        status_rules = {
            "skipped": not file.is_data,
            "unsupported": file.is_workbook,
            "failed": not file.is_sound,
            "empty": not file.rows,
            "loaded": True,
        }
        column_count = (
            max(map(len, file.rows), default=0) if file.is_daily else len(file.headers)
        )
        yield {
            "file_path": file.file_path,
            "status": next(
                status for status, applies in status_rules.items() if applies
            ),
            "row_count": len(file.rows) if file.is_sound else None,
            "column_count": column_count if file.is_sound else None,
            "file_size_kb": (
                None if file.file_bytes is None else len(file.file_bytes) / 1024
            ),
            "modified_at": file.modified_at,
        }


def file_kind(world):
    for file in (file for file in world.files if file.headers or file.is_daily):
        name = file.name.lower()
        headers = "\0".join(file.headers).lower()
        rules = {
            ("daily", "name"): "daily" in name,
            ("historical", "name"): "historical" in name or "T12M_" in file.name,
            ("weekly", "name"): "weekly" in name,
            ("ratings", "name"): "ratings" in name,
            ("weekly", "headers"): "week" in headers,
            ("historical", "headers"): "t12m" in headers,
            ("unknown", "none"): True,
        }
        kind, decided_by = next(
            outcome for outcome, applies in rules.items() if applies
        )
        yield {"file_path": file.file_path, "kind": kind, "decided_by": decided_by}


def raw_cell_archive(world):
    return _cells(file for file in world.loadable if file.is_csv)


def latest_file_rows(world):
    latest_paths = {
        row["file_path"] for row in file_inventory(world) if row["is_latest"]
    }
    return _cells(file for file in world.files if file.file_path in latest_paths)


def _cells(files):
    for file in files:
        for row_no, row in enumerate(file.rows, 1):
            for column, header in enumerate(file.headers or [None] * len(row)):
                yield {
                    "file_path": file.file_path,
                    "row_no": row_no,
                    "column_no": column + 1,
                    "raw_header": header,
                    "raw_value": row[column],
                }


def json_scan(world):
    for file in (file for file in world.loadable if not file.is_csv):
        for row_no, record in enumerate(parse_json_objects(file.text), 1):
            for key, value in record.items():
                is_number = isinstance(value, JsonNumber)
                if value is not None:
                    yield {
                        "file_path": file.file_path,
                        "row_no": row_no,
                        "field_name": key,
                        "text_value": None if is_number else format_json_cell(value),
                        "number_value": float(value) if is_number else None,
                    }


def workbook_scan(world):
    parsers = {"number": float, "percent": float, "text": number}
    for workbook in (Workbook(**row) for row in world.table("workbook_files")):
        for sheet_no, (sheet_name, records) in enumerate(workbook.sheets, 1):
            for row_no, record in enumerate(records[1:], 1):
                for column, (kind, text) in enumerate(record):
                    yield {
                        "delivery_id": workbook.delivery_id,
                        "file_path": workbook.file_path,
                        "sheet_no": sheet_no,
                        "sheet_name": sheet_name,
                        "row_no": row_no,
                        "column_no": column + 1,
                        "raw_header": records[0][column][1],
                        "cell_type": kind,
                        "raw_value": text,
                        "number_value": (
                            parsers[kind](text) if kind in parsers else None
                        ),
                        "is_export": workbook.is_export
                        and records is workbook.with_ids,
                    }
