"""Exact percentiles per group, for groups of any size.

Spark's ``percentile`` holds an entire group in one task's memory. This module does that only for
groups known to be small. Otherwise a histogram locates the target ranks, and only the buckets
containing them are refined, down to single values. Two scans are usually enough.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfpulse.frames import aggregate, with_columns, project, stack, union_sources
from shelfpulse.functions.arithmetic import (
    interpolate,
    exact_percentile,
    percentile_ranks,
)
from shelfpulse.functions.sql import comma_join
from shelfpulse.operators.histograms import (
    equal_width_bucket_expr,
    build_histogram,
    build_histogram_with_subtotals,
    log_bucket_expr,
    refine_buckets,
)
from shelfpulse.operators.series import window
from shelfpulse.sizing import MAX_GROUP_ROWS, join_group_aggregates, is_small_input
from shelfpulse.workspace import checkpoint_with_metrics

_REFINEMENT_BUCKETS = 2048


def compute_group_statistics(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    levels: Sequence[int],
    measures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``<column>_p<level>`` and any additional aggregates in ``measures`` per group.

    Levels are integer percentages. Percentiles ignore nulls and interpolate linearly at
    ``level / 100 * (n - 1)``. Without ``measures``, groups with no values may be omitted.
    """
    measures = dict(measures or {})
    if is_small_input(df):
        return _compute_percentiles_by_sort(df, keys, columns, levels, measures)
    if not measures:
        return _compute_percentiles_by_rank(df, keys, columns, levels)
    aggregated, group_counts = checkpoint_with_metrics(
        aggregate(df, keys, _group_rows="count(*)", **measures),
        count="count(*)",
        large=f"count_if(_group_rows > {MAX_GROUP_ROWS.of(df)})",
    )
    if group_counts["large"]:
        percentiles = _compute_percentiles_by_rank(df, keys, columns, levels)
    else:
        percentiles = _compute_percentiles_by_sort(df, keys, columns, levels, {})
    return join_group_aggregates(
        aggregated.drop("_group_rows"), percentiles, keys, count=group_counts["count"]
    )


def compute_percentiles_and_subtotals(
    df: DataFrame,
    keys: Sequence[str],
    subgroup_key: str,
    columns: Sequence[str],
    levels: Sequence[int],
) -> tuple[DataFrame, DataFrame]:
    """Compute percentiles per group, and ``<column>_sum`` and ``<column>_count`` per subgroup.

    Subtotals are computed in the same scan as the initial histogram. Groups and subgroups with
    no values are omitted.
    """
    measures = {"sum": "sum(_value)", "count": "count(*)"}
    values = _unpivot_values(df, (*keys, subgroup_key), columns)
    histogram, subgroup_stats = build_histogram_with_subtotals(
        values, (*keys, "_column"), subgroup_key, **measures
    )
    pivot_exprs = {
        f"{column}_{name}": f"max({name}) FILTER (WHERE _column = {i})"
        for i, column in enumerate(columns)
        for name in measures
    }
    subtotals = aggregate(subgroup_stats, (*keys, subgroup_key), **pivot_exprs)
    return _compute_percentiles_by_rank(df, keys, columns, levels, histogram), subtotals


def _compute_percentiles_by_sort(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    levels: Sequence[int],
    measures: Mapping[str, str],
) -> DataFrame:
    sorted_arrays = {
        f"_sorted_{column}": f"sort_array(collect_list({column}))" for column in columns
    }
    percentile_exprs = {
        f"{c}_p{n}": exact_percentile(f"_sorted_{c}", n)
        for c in columns
        for n in levels
    }
    return project(
        aggregate(df, keys, **measures, **sorted_arrays),
        *keys,
        *measures,
        **percentile_exprs,
    )


def _unpivot_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-null ``_value``, with its source column index in ``_column``."""
    rows = ({"_column": i, "_value": f"double({c})"} for i, c in enumerate(columns))
    return stack(df, keys, rows).filter("_value IS NOT NULL")


def _compute_percentiles_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    levels: Sequence[int],
    histogram: DataFrame | None = None,
) -> DataFrame:
    series_keys = (*keys, "_column")
    values = _unpivot_values(df, keys, columns)
    histogram = histogram or build_histogram(
        values, series_keys, log_bucket_expr("_value")
    )
    buckets = _find_buckets_at_ranks(values, histogram, series_keys, levels)
    buckets_by_level = project(
        buckets, "*", _level=f"explode(array({comma_join(levels)}))"
    )
    has_lower_rank, has_upper_rank = (
        _contains_rank(rank) for rank in percentile_ranks("_count", "_level")
    )

    def percentile_expr(column_index: int, level: int) -> str:
        filter_clause = f"FILTER (WHERE _column = {column_index} AND _level = {level})"
        return interpolate(
            f"min(_low) {filter_clause}",
            f"max(_low) {filter_clause}",
            f"max(_count) {filter_clause}",
            level,
        )

    return aggregate(
        buckets_by_level.filter(f"{has_lower_rank} OR {has_upper_rank}"),
        keys,
        **{
            f"{c}_p{n}": percentile_expr(i, n)
            for i, c in enumerate(columns)
            for n in levels
        },
    )


def _find_buckets_at_ranks(
    values: DataFrame,
    histogram: DataFrame,
    series_keys: Sequence[str],
    levels: Sequence[int],
) -> DataFrame:
    """Refine a coarse ``histogram`` to the single-valued buckets that contain the target ranks.

    For each bucket, ``_count`` is the number of values in its series and ``_below`` is the number
    of those values below the bucket.
    """
    ranks = (rank for level in levels for rank in percentile_ranks("_count", level))
    has_target_rank = " OR ".join(_contains_rank(rank) for rank in ranks)
    needs_refinement = "_low < _high"
    is_sortable = f"_size <= {MAX_GROUP_ROWS.of(values)}"
    buckets = with_columns(
        histogram,
        _count=f"sum(_size) OVER (PARTITION BY {comma_join(series_keys)})",
        _below=f"sum(_size) OVER ({window(series_keys, ['_low'])}) - _size",
    ).filter(has_target_rank)
    while True:
        buckets, pending_counts = checkpoint_with_metrics(
            buckets,
            open=f"count_if({needs_refinement})",
            large=f"count_if({needs_refinement} AND NOT {is_sortable})",
        )
        refined = refine_buckets(
            values,
            buckets.filter(needs_refinement),
            pending_counts["open"],
            series_keys,
            bucket=f"if({is_sortable}, _value, {equal_width_bucket_expr(_REFINEMENT_BUCKETS)})",
            _count="max(_count)",
            _below="max(_below)",
        )
        offset_in_parent = (
            f"sum(_size) OVER ({window((*series_keys, '_from'), ['_low'])}) - _size"
        )
        target_buckets = (
            with_columns(refined, _below=f"_below + {offset_in_parent}")
            .filter(has_target_rank)
            .drop("_from")
        )
        buckets = union_sources(
            buckets.filter(f"NOT {needs_refinement}"), target_buckets
        )
        if not pending_counts["large"]:
            return buckets


def _contains_rank(rank: str) -> str:
    return f"{rank} - _below BETWEEN 0 AND _size - 1"
