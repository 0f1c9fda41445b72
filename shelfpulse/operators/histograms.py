"""Histograms that summarize groups too large to sort and support refining selected buckets.

A histogram has one row per bucket, with the ``_size``, ``_low`` and ``_high`` of its values.
Buckets within a group never overlap and are aggregated map-side, so raw values are not shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfpulse.frames import aggregate, aggregate_grouping_sets, with_columns, project
from shelfpulse.sizing import join_group_aggregates
from shelfpulse.workspace import stage

_BUCKET_AGGREGATES = {
    "_size": "count(*)",
    "_low": "min(_value)",
    "_high": "max(_value)",
}


def log_bucket_expr(value: str) -> str:
    """Build SQL for log-scale buckets, each about 1.5% wide, without needing the value range."""
    return f"coalesce(int(signum({value}) * (floor(64 * ln(abs({value}))) + 50000)), 0)"


def equal_width_bucket_expr(num_buckets: int) -> str:
    """Build SQL that splits a bucket into equal-width buckets, for use with ``refine_buckets``.

    The minimum and maximum always fall into different buckets, so refinement terminates.
    """
    return f"width_bucket(_value, _from, _to, {num_buckets:d})"


def build_histogram(
    values: DataFrame, keys: Sequence[str], bucket: str, **measures: str
) -> DataFrame:
    """Bucket the non-null ``_value`` column of each group."""
    bucketed = with_columns(values, _bucket=bucket)
    return aggregate(
        bucketed, (*keys, "_bucket"), **_BUCKET_AGGREGATES, **measures
    ).drop("_bucket")


def build_histogram_with_subtotals(
    values: DataFrame, keys: Sequence[str], subgroup_key: str, **measures: str
) -> tuple[DataFrame, DataFrame]:
    """Compute each group's log-scale histogram and its subgroup measures in a single scan."""
    grouping_sets = [(*keys, "_bucket"), (*keys, subgroup_key)]
    bucketed = with_columns(values, _bucket=log_bucket_expr("_value"))
    aggregated = stage(
        aggregate_grouping_sets(
            bucketed, grouping_sets, **_BUCKET_AGGREGATES, **measures
        )
    )
    return (
        aggregated.filter("_bucket IS NOT NULL").select(*keys, *_BUCKET_AGGREGATES),
        aggregated.filter("_bucket IS NULL").select(*keys, subgroup_key, *measures),
    )


def refine_buckets(
    values: DataFrame,
    parent_buckets: DataFrame,
    parent_count: int,
    keys: Sequence[str],
    bucket: str,
    **measures: str,
) -> DataFrame:
    """Split ``parent_count`` checkpointed buckets into finer ones with one more scan of ``values``.

    ``bucket`` and ``measures`` can reference the parent bucket's columns, with its bounds exposed
    as ``_from`` and ``_to``. The resulting buckets retain ``_from``.
    """
    bucket_ranges = project(
        parent_buckets, "* EXCEPT (_low, _high)", _from="_low", _to="_high"
    )
    values_in_range = join_group_aggregates(
        with_columns(values, _magnitude=log_bucket_expr("_value")),
        with_columns(bucket_ranges, _magnitude=log_bucket_expr("_from")),
        (*keys, "_magnitude"),
        how="inner",
        count=parent_count,
    ).filter("_value BETWEEN _from AND _to")
    return build_histogram(values_in_range, (*keys, "_from"), bucket, **measures)
