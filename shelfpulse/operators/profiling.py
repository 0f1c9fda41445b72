"""Profile raw sheet cells before any cleaning.

For unsplit sheets, each column is profiled map-side as an array and only the profiles are shuffled.
For files split into parts, the same statistics are computed by aggregating over the cells.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfpulse.frames import (
    aggregate,
    with_columns,
    with_columns_once,
    project,
    union_sources,
)
from shelfpulse.functions.arithmetic import (
    snap_to_zero,
    exceeds_threshold,
    percent,
    exact_percentile,
    z_score,
)
from shelfpulse.functions.arrays import array_deviation, array_mean, count_where
from shelfpulse.functions.numbers import DECIMAL
from shelfpulse.functions.sql import (
    case_when,
    cell_at,
    is_blank,
    let,
    matches,
    record,
    strip_whitespace,
)
from shelfpulse.operators.percentiles import compute_group_statistics
from shelfpulse.operators.statistics import iqr_fence_exprs
from shelfpulse.rules import DEFAULT_RULES
from shelfpulse.sizing import join_group_aggregates
from shelfpulse.sources.sheets import has_parts
from shelfpulse.workspace import stage

# Values treated as missing. Matching is case-insensitive and does not trim whitespace.
MISSING_TOKENS = ("", "N/A", "NA", "null", "none", "NaN")
ID_PATTERN = r"\A[A-Z0-9]{10}\z"
# Header patterns for ID columns, columns that must be populated, and non-negative columns.
ID_HEADER_PATTERN = "(?i)ASIN"
CRITICAL_HEADER_PATTERN = "(?i:ASIN)|Revenue|Units"
AMOUNT_HEADER_PATTERN = "Revenue|GMS|Units"
# A critical column is flagged if more than this percentage of its values is missing.
MAX_MISSING_PERCENTAGE = 10

COLUMN_KEY = ("file_path", "column_no")
GENERAL_STATS = (
    "column_type",
    "total_values",
    "null_count",
    "unique_count",
    "duplicate_count",
    "min_length",
    "max_length",
    "blank_count",
    "invalid_ids",
)
NUMERIC_STATS = (
    "min_value",
    "max_value",
    "mean_value",
    "median_value",
    "std_value",
    "outliers_iqr",
    "outliers_zscore",
    "negative_values",
)

_METADATA_COLUMNS = (*COLUMN_KEY, "raw_header", "size_bytes")
_QUARTILES = (25, 50, 75)
_LENGTHS = "transform(filled, _cell -> length(_cell))"
# Text column statistic -> (aggregate function that merges parts, per-part expression).
_TEXT_STATS = {
    "min_length": ("min", f"array_min({_LENGTHS})"),
    "max_length": ("max", f"array_max({_LENGTHS})"),
    "blank_count": ("sum", count_where("filled", "_cell", is_blank("_cell"))),
    "invalid_ids": (
        "sum",
        count_where("filled", "_cell", "NOT " + matches("_cell", ID_PATTERN)),
    ),
}
# Predicates for the numeric column counts, and the reference statistics they compare against.
_COUNT_CONDITIONS = {
    "outliers_iqr": "_x < _lower OR _x > _upper",
    "outliers_zscore": exceeds_threshold(
        z_score("_x", "_mean", "_deviation"), DEFAULT_RULES.z_limit
    ),
    "negative_values": "_x < 0",
}
_REFERENCE_STATS = {
    "outliers_iqr": dict(
        zip(("_lower", "_upper"), iqr_fence_exprs("p25", "p75"), strict=True)
    ),
    "outliers_zscore": {"_mean": "mean", "_deviation": "deviation"},
    "negative_values": {},
}


def profile_columns(sheets: DataFrame) -> DataFrame:
    """Return one row per column with general statistics and, where applicable, numeric statistics.

    A column is numeric if all non-missing cells are plain decimal numbers, so a value like ``12%``
    makes it text. Columns of a file with no rows have zero ``total_values``.
    """
    if not has_parts(sheets):
        return _profile_whole_sheets(sheets)
    whole_sheets = sheets.filter("part_no IS NULL")
    sheet_parts = sheets.filter("part_no IS NOT NULL")
    return union_sources(
        _profile_whole_sheets(whole_sheets), _profile_sheet_parts(sheet_parts)
    )


def summarize_file_quality(profile: DataFrame) -> DataFrame:
    """Summarize each file's shape, null percentage and flagged critical columns."""
    return aggregate(profile, ["file_path"], **_build_file_aggregates())


def summarize_quality_by_type(profile: DataFrame) -> DataFrame:
    """Summarize column count, mean null percentage, outliers and invalid IDs by column type."""
    return aggregate(
        profile.filter("total_values > 0"),
        ["column_type"],
        column_count="count(*)",
        mean_null_percentage=f"avg({percent('null_count', 'total_values')})",
        outliers_iqr=_total("outliers_iqr"),
        invalid_ids=_total("invalid_ids"),
    )


def summarize_overall_quality(profile: DataFrame) -> DataFrame:
    """Summarize data quality across all files in exactly one row. Means are unweighted."""
    column_types = ("numeric", "text")
    null_pct = percent("null_count", "total_values")
    file_stats = aggregate(
        profile,
        ["file_path"],
        **_build_file_aggregates(),
        **{
            f"{t}_columns": f"count_if(column_type = '{t}' AND total_values > 0)"
            for t in column_types
        },
        **{
            f"{t}_shares": f"sum(if(column_type = '{t}', {null_pct}, 0))"
            for t in column_types
        },
        **{stat: f"sum({stat})" for stat in ("invalid_ids", "outliers_iqr")},
    )
    return aggregate(
        file_stats,
        [],
        file_count="count(*)",
        total_rows=_total("row_count"),
        total_columns=_total("column_count"),
        mean_rows="avg(row_count)",
        mean_columns="avg(column_count)",
        mean_null_percentage="avg(overall_null_percentage)",
        files_with_issues="count_if(critical_issues_count > 0)",
        **{f"{t}_columns": _total(f"{t}_columns") for t in column_types},
        **{
            f"{t}_null_percentage": f"try_divide(sum({t}_shares), sum({t}_columns))"
            for t in column_types
        },
        invalid_ids=_total("invalid_ids"),
        outliers_iqr=_total("outliers_iqr"),
    )


def _extract_non_missing_cells(sheets: DataFrame) -> DataFrame:
    """Return one row per column with its non-missing cells and, if numeric, their parsed values."""
    max_token_length = max(len(token) for token in MISSING_TOKENS)
    is_missing = matches("_cell", rf"(?i)\A(?:{'|'.join(MISSING_TOKENS)})\z")
    cells = f"transform(rows, _cells -> {cell_at('_cells', '_place + 1')})"
    column_struct = record(
        column_no="_place + 1",
        raw_header="_header",
        total_values="bigint(size(rows))",
        filled=f"filter({cells}, _cell -> octet_length(_cell) > {max_token_length} OR NOT {is_missing})",
    )
    columns_df = sheets.selectExpr(
        "file_path",
        "size_bytes",
        f"inline(transform(headers, (_header, _place) -> {column_struct}))",
    )
    is_decimal = matches("_cell", rf"\A[\h\v]*+[+-]?{DECIMAL}[\h\v]*+\z")
    cast_expr = f"coalesce(try_cast(_cell AS DOUBLE), try_cast({strip_whitespace('_cell')} AS DOUBLE)) + 0D"
    typed_df = with_columns_once(
        columns_df, is_numeric=f"forall(filled, _cell -> {is_decimal})"
    )
    return with_columns(
        typed_df,
        numbers=f"if(is_numeric, sort_array(transform(filled, _cell -> {cast_expr})), array())",
    )


def _profile_whole_sheets(sheets: DataFrame) -> DataFrame:
    base_stats = with_columns(
        _extract_non_missing_cells(sheets),
        number_count="size(numbers)",
        lowest="get(numbers, 0)",
        highest="try_element_at(numbers, -1)",
        mean=array_mean("numbers"),
        **{f"p{level}": exact_percentile("numbers", level) for level in _QUARTILES},
    )
    stat_exprs = {
        "filled_count": "size(filled)",
        "distinct": "if(is_numeric, size(array_distinct(numbers)), size(array_distinct(filled)))",
        **{name: expr for name, (_, expr) in _TEXT_STATS.items()},
        **{
            name: let(count_where("numbers", "_x", condition), **_REFERENCE_STATS[name])
            for name, condition in _COUNT_CONDITIONS.items()
        },
    }
    column_stats = with_columns(
        base_stats, deviation=_stable_stddev_expr(array_deviation("numbers", "mean"))
    )
    return _build_profile(column_stats, stat_exprs)


def _profile_sheet_parts(sheet_parts: DataFrame) -> DataFrame:
    column_parts = stage(_extract_non_missing_cells(sheet_parts))
    column_stats = stage(
        aggregate(
            column_parts,
            _METADATA_COLUMNS,
            total_values="sum(total_values)",
            is_numeric="bool_and(is_numeric)",
            _filled_count="sum(size(filled))",
            **{
                f"_{name}": f"{agg_func}({expr})"
                for name, (agg_func, expr) in _TEXT_STATS.items()
            },
        )
    )
    typed_df = join_group_aggregates(
        column_parts.drop("is_numeric"),
        column_stats.select(*COLUMN_KEY, "is_numeric"),
        COLUMN_KEY,
    )
    text_values = project(
        typed_df.filter("NOT is_numeric"), *COLUMN_KEY, cell="explode(filled)"
    )
    numeric_values = project(
        typed_df.filter("is_numeric"), *COLUMN_KEY, _x="explode(numbers)"
    )
    distinct_counts = aggregate(
        union_sources(text_values, numeric_values).distinct(),
        COLUMN_KEY,
        _distinct="count(*)",
    )

    agg_exprs = {"number_count": "count(*)", "lowest": "min(_x)", "highest": "max(_x)"}
    agg_exprs |= {"mean": "avg(_x)", "deviation": "stddev_samp(_x)"}
    numeric_stats = compute_group_statistics(
        numeric_values, COLUMN_KEY, ["_x"], _QUARTILES, agg_exprs
    )
    quartiles = {f"p{level}": f"_x_p{level}" for level in _QUARTILES}
    numeric_stats = stage(
        with_columns(
            numeric_stats, deviation=_stable_stddev_expr("deviation"), **quartiles
        )
    )
    reference_exprs = {
        name: expr
        for exprs in _REFERENCE_STATS.values()
        for name, expr in exprs.items()
    }
    anomaly_counts = aggregate(
        join_group_aggregates(
            numeric_values,
            project(numeric_stats, *COLUMN_KEY, **reference_exprs),
            COLUMN_KEY,
        ),
        COLUMN_KEY,
        **{
            f"_{name}": f"count_if({condition})"
            for name, condition in _COUNT_CONDITIONS.items()
        },
    )
    for stats_df in (distinct_counts, numeric_stats, anomaly_counts):
        column_stats = column_stats.join(stats_df, list(COLUMN_KEY), "left")
    stat_names = ("filled_count", "distinct", *_TEXT_STATS, *_COUNT_CONDITIONS)
    return _build_profile(column_stats, {name: f"_{name}" for name in stat_names})


def _stable_stddev_expr(stddev: str) -> str:
    return f"if(number_count > 1 AND lowest = highest, 0D, {stddev})"


def _build_profile(column_stats: DataFrame, stat_exprs: Mapping[str, str]) -> DataFrame:
    """Build each column's profile from the statistics that apply to its type and header."""

    def text_stat_expr(name: str, condition: str = "true") -> str:
        return case_when((f"NOT is_numeric AND {condition}", stat_exprs[name]))

    def numeric_stat_expr(name: str, condition: str = "true") -> str:
        return case_when((f"number_count > 0 AND {condition}", stat_exprs[name]))

    return project(
        column_stats,
        *_METADATA_COLUMNS,
        column_type="if(is_numeric, 'numeric', 'text')",
        total_values="total_values",
        null_count=f"total_values - {stat_exprs['filled_count']}",
        unique_count=f"coalesce(bigint({stat_exprs['distinct']}), 0L)",
        duplicate_count="total_values - unique_count - least(null_count, 1)",
        min_length=text_stat_expr("min_length"),
        max_length=text_stat_expr("max_length"),
        blank_count=text_stat_expr("blank_count"),
        invalid_ids=text_stat_expr(
            "invalid_ids", matches("raw_header", ID_HEADER_PATTERN)
        ),
        min_value=snap_to_zero("lowest"),
        max_value=snap_to_zero("highest"),
        mean_value=snap_to_zero("mean"),
        median_value=snap_to_zero("p50"),
        std_value=snap_to_zero("deviation"),
        outliers_iqr=numeric_stat_expr("outliers_iqr"),
        outliers_zscore=numeric_stat_expr("outliers_zscore"),
        negative_values=numeric_stat_expr(
            "negative_values", matches("raw_header", AMOUNT_HEADER_PATTERN)
        ),
    )


def _build_file_aggregates() -> dict[str, str]:
    is_flagged = (
        f"100 * null_count > {MAX_MISSING_PERCENTAGE} * total_values "
        f"AND {matches('raw_header', CRITICAL_HEADER_PATTERN)}"
    )
    flagged_columns = f"sort_array(collect_list(if({is_flagged}, struct(column_no, raw_header), NULL)))"
    null_pct = percent("sum(null_count)", "sum(total_values)")
    return {
        "row_count": "max(total_values)",
        "column_count": "int(count(*))",
        "file_size_kb": "max(size_bytes) / 1024D",
        "overall_null_percentage": f"coalesce({null_pct}, 0D)",
        "critical_issues_count": f"int(count_if({is_flagged}))",
        "critical_columns": f"array_join({flagged_columns}.raw_header, '; ')",
    }


def _total(column: str) -> str:
    return f"coalesce(sum({column}), 0L)"
