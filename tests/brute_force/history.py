from datetime import date, timedelta

from tests.brute_force.parsing import call_or_none


def history_coverage(dataset):
    history_keys = {
        (r["asin"], r["week_year"], r["week_number"])
        for r in dataset.table("metric_history")
    }
    for file in (file for file in dataset.exports if file.named_week is not None):
        if week_start := call_or_none(
            date.fromisocalendar, file.year, file.named_week, 1
        ):
            previous_week = (week_start - timedelta(7)).isocalendar()[:2]
            covered_count = sum(
                (asin, *previous_week) in history_keys for asin in file.ids
            )
            yield {
                "file_path": file.file_path,
                "week_year": file.year,
                "week_number": file.named_week,
                "total_asins": len(file.ids),
                "asins_with_history": covered_count,
                "first_week_asins": len(file.ids) - covered_count,
                "historical_available": covered_count > 0,
                "has_embedded_wow": any("WoW" in header for header in file.headers),
            }
