"""Normalize product-level feeds with varying column names to the common sales schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfpulse.frames import with_columns, with_columns_once, project, stack
from shelfpulse.functions import dates, filenames, numbers
from shelfpulse.functions.headers import is_metric_header
from shelfpulse.functions.sql import (
    case_when,
    cell_at,
    comma_join,
    first_position,
    let,
    matches,
    record,
    strip_whitespace,
    text,
)
from shelfpulse.sources.sheets import (
    aggregate_across_parts,
    has_parts,
    filter_first_parts,
    explode_sheet_rows,
)
from shelfpulse.sources.vocabulary import DEFAULT_FEED_ALIASES, FeedAlias

TEXT_TARGETS = ("asin", "sku", "product_title")
AMOUNT_TARGETS = ("ordered_revenue", "ordered_units", "ccogs", "promotional_rebates")
# Headers containing one of these keywords are candidate date columns.
DATE_KEYWORDS = ("date", "snapshot", "period", "day", "week")

_NO_MATCH = (
    "CAST(NULL AS STRUCT<is_loose: BOOLEAN, alias_rank: BIGINT, column_no: INT>)"
)
_DATE_METADATA_COLUMNS = ("date_column", "date_source", "file_date")


def match_columns(
    feeds: DataFrame, aliases: Sequence[FeedAlias] = DEFAULT_FEED_ALIASES
) -> DataFrame:
    """Return the best-matching source header, if any, for each feed and target sales column."""
    targets = dict.fromkeys(
        [*TEXT_TARGETS, *(alias.target_column for alias in aliases)]
    )
    best_matches = stack(
        _add_header_keys(filter_first_parts(feeds)),
        ("file_path", "headers"),
        (
            {"target_column": text(t), "best": _best_match_expr(t, aliases)}
            for t in targets
        ),
    )
    return project(
        best_matches.filter("best IS NOT NULL"),
        "file_path",
        "target_column",
        "best.column_no",
        raw_header="element_at(headers, best.column_no)",
        alias_rank="best.alias_rank",
        is_exact="NOT best.is_loose",
    )


def extract_dated_rows(feeds: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode feeds into rows with ``snapshot_date`` and ``date_source``.

    If a feed's date column contains any valid date, each row uses its own value. Otherwise all
    rows use the date in the file name, falling back to the file's modification time.
    """
    has_date_keyword = matches("_header", f"(?i){'|'.join(DATE_KEYWORDS)}")
    with_date_candidates = with_columns_once(
        feeds,
        date_column=first_position(
            "headers",
            "_header",
            f"{has_date_keyword} AND NOT {is_metric_header('_header')}",
        ),
        named_date=f"CAST({filenames.name_date('file_name')} AS TIMESTAMP_NTZ)",
    )
    has_dates = f"date_column > 0 AND exists(rows, _cells -> {_row_date_expr('_cells')} IS NOT NULL)"
    if has_parts(feeds):
        with_date_candidates = aggregate_across_parts(
            with_date_candidates, has_dates=f"bool_or({has_dates})"
        )
        has_dates = f"coalesce(has_dates, {has_dates})"
    with_date_source = with_columns_once(
        with_date_candidates,
        date_source=case_when(
            (has_dates, "'column'"),
            ("named_date IS NOT NULL", "'name'"),
            otherwise="'modified'",
        ),
        file_date="coalesce(named_date, modified_at)",
    )
    return with_columns(
        explode_sheet_rows(
            with_date_source, *_DATE_METADATA_COLUMNS, *passthrough_columns
        ),
        snapshot_date=f"if(date_source = 'column', {_row_date_expr('cells')}, file_date)",
    )


def normalize_feeds(
    feeds: DataFrame, aliases: Sequence[FeedAlias] = DEFAULT_FEED_ALIASES
) -> DataFrame:
    """Convert each feed row to a sales line, dropping totals rows (those with an empty ID)."""
    positions = {
        f"{target}_at": f"{_best_match_expr(target, aliases)}.column_no"
        for target in (*TEXT_TARGETS, *AMOUNT_TARGETS)
    }
    rows = extract_dated_rows(
        with_columns_once(_add_header_keys(feeds), **positions), *positions
    )
    cells = with_columns(
        rows, **{name.removesuffix("_at"): cell_at("cells", name) for name in positions}
    )
    amounts = {
        target: f"coalesce({numbers.parse_number(target)}, 0D)"
        for target in AMOUNT_TARGETS
    }
    amounts["ordered_units"] = numbers.to_unit_count(
        numbers.parse_number("ordered_units")
    )
    return project(
        cells.filter("asin != '' OR asin_at IS NULL"),
        "file_path",
        "row_no",
        "asin",
        sku="if(sku_at IS NULL, asin, sku)",
        snapshot_date="snapshot_date",
        product_title="product_title",
        **amounts,
    )


def _add_header_keys(feeds: DataFrame) -> DataFrame:
    return with_columns_once(
        feeds,
        keys=f"transform(headers, _header -> lower({strip_whitespace('_header')}))",
    )


def _best_match_expr(target: str, aliases: Sequence[FeedAlias]) -> str:
    """Build SQL that selects the best header match for ``target``.

    Exact matches take precedence over substring matches, with ties broken by alias rank and then
    by leftmost column. Headers containing a percent sign never match an amount column.
    """
    target_aliases = [alias for alias in aliases if alias.target_column == target]
    if not target_aliases:
        return _NO_MATCH
    alias_structs = comma_join(
        record(
            name=text(alias.source_name.strip().lower()), rank=f"{alias.alias_rank:d}L"
        )
        for alias in target_aliases
    )
    is_match = "contains(_key, _alias.name)"
    if target in AMOUNT_TARGETS:
        is_match += " AND NOT contains(_key, '%')"
    match_struct = record(
        is_loose="_key != _alias.name", alias_rank="_alias.rank", column_no="_place + 1"
    )
    best_alias = f"array_min(transform(array({alias_structs}), _alias -> if({is_match}, {match_struct}, NULL)))"
    return f"array_min(transform(keys, (_key, _place) -> {best_alias}))"


def _row_date_expr(cells: str) -> str:
    return let(dates.parse_timestamp("_cell"), _cell=cell_at(cells, "date_column"))
