from collections import Counter, defaultdict

from tests.brute_force.parsing import File
from tests.brute_force.world import mean, percentage, values


def selection_scan(dataset):
    for file in (File(**row) for row in dataset.table("selection_files")):
        column_names = [header.lower() for header in file.headers]
        asin_indexes = [
            i
            for i, name in enumerate(column_names)
            if name == "asin" or "matched_asin" in name
        ]
        asins = [row[asin_indexes[0]] for row in file.rows] if asin_indexes else []
        for asin in set(asins) - {""}:
            yield {
                "file_path": file.file_path,
                "asin": asin,
                "first_row_no": asins.index(asin) + 1,
                "occurrences": asins.count(asin),
            }


def watch_list_refresh(dataset):
    vendors = sorted(dataset.table("vendor_map"), key=lambda vendor: vendor["line_no"])
    vendor_names = {vendor["vendor_code"]: vendor["vendor_name"] for vendor in vendors}
    existing_lists = defaultdict(set)
    incoming_lists = defaultdict(set)
    for row in dataset.list_lines:
        existing_lists[row["asin"]].add(row["source_file"])
    for row in selection_scan(dataset):
        incoming_lists[row["asin"]].add(row["file_path"].split("/")[-1])

    def resolve_vendor_code(list_names):
        for vendor in vendors:
            if vendor["vendor_name"] and any(
                vendor["vendor_name"].lower() in n.lower() for n in list_names
            ):
                return vendor["vendor_code"]
        return None

    for asin in existing_lists.keys() | incoming_lists.keys():
        list_names = existing_lists[asin] | incoming_lists[asin]
        vendor_code = resolve_vendor_code(list_names)
        previous_code = resolve_vendor_code(existing_lists[asin])
        change_kind = "kept" if vendor_code == previous_code else "reassigned"
        yield {
            "asin": asin,
            "list_count": len(list_names),
            "vendor_code": vendor_code,
            "vendor_name": vendor_names.get(vendor_code),
            "previous_vendor_code": previous_code,
            "change_kind": change_kind if existing_lists[asin] else "added",
        }


def catalog_overlap_report(dataset):
    for file in dataset.exports:
        matched_count = len(file.ids & dataset.listed)
        yield {
            "file_path": file.file_path,
            "total_raw_asins": len(file.ids),
            "total_reference_asins": len(dataset.listed),
            "matched_asins": matched_count,
            "orphaned_asins": len(file.ids - dataset.listed),
            "missing_asins": len(dataset.listed - file.ids),
            "duplicate_reference_asins": len(dataset.list_lines) - len(dataset.listed),
            "match_percentage": percentage(matched_count, len(file.ids)),
            "overlap_percentage": percentage(matched_count, len(dataset.listed)),
        }


def _count_unmatched_asins(dataset):
    return Counter(
        asin for file in dataset.exports for asin in file.ids - dataset.listed
    )


def overlap_rollup(dataset):
    file_reports = list(catalog_overlap_report(dataset))
    sum_columns = ("matched_asins", "orphaned_asins", "missing_asins")
    yield {name: sum(values(file_reports, name)) for name in sum_columns} | {
        "file_count": len(file_reports),
        "raw_asins": sum(values(file_reports, "total_raw_asins")),
        "reference_asins": len(dataset.listed),
        "unique_orphans": len(_count_unmatched_asins(dataset)),
        "mean_match_percentage": mean(values(file_reports, "match_percentage")),
    }


def unmatched_samples(dataset):
    for file in dataset.exports:
        unmatched_by_side = {
            "orphaned": file.ids - dataset.listed,
            "missing": dataset.listed - file.ids,
        }
        for side, asins in unmatched_by_side.items():
            for rank, asin in enumerate(sorted(asins)[:20], 1):
                yield {
                    "file_path": file.file_path,
                    "side": side,
                    "sample_rank": rank,
                    "asin": asin,
                }


def recurring_orphans(dataset):
    ranking = sorted(
        (-count, asin)
        for asin, count in _count_unmatched_asins(dataset).items()
        if count > 1
    )
    for rank, (negated_count, asin) in enumerate(ranking[:10], 1):
        yield {"asin": asin, "file_count": -negated_count, "orphan_rank": rank}
