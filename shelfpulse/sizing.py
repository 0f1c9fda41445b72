"""Size checks that choose between a simple query plan and a skew-tolerant one.

Both plans return the same rows. The limits are session settings documented in the README.
"""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.frames import aggregate, with_columns, project
from shelfpulse.functions.sql import map_lookup
from shelfpulse.workspace import checkpoint_with_metrics


class ConfigLimit(NamedTuple):
    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


SMALL_INPUT_BYTES = ConfigLimit("spark.shelfpulse.smallInputBytes", 32 << 20)
MAX_GROUP_ROWS = ConfigLimit("spark.shelfpulse.maxGroupRows", 200_000)
MAX_BROADCAST_ROWS = ConfigLimit("spark.shelfpulse.maxBroadcastRows", 200_000)
MAX_BUCKET_ROWS = ConfigLimit("spark.shelfpulse.maxBucketRows", 500_000)
MAX_PART_BYTES = ConfigLimit("spark.shelfpulse.maxPartBytes", 8 << 20)

_BYTES_PER_TASK = 64 << 20
_WIDE_ROWS_PER_TASK = 50_000


def is_small_input(df: DataFrame) -> bool:
    """Return whether the plan's total input size is at most ``SMALL_INPUT_BYTES``.

    The limit is a fraction of a typical task's input, so no group can overload a task and
    operators can skip the job that measures group sizes. The estimate is based on file sizes;
    a source of unknown size is never considered small.
    """
    input_bytes = sum(
        int(str(source.stats().sizeInBytes())) for source in _get_plan_leaves(df)
    )
    return input_bytes <= SMALL_INPUT_BYTES.of(df)


def get_bucket_count(df: DataFrame, key: str) -> int | None:
    """Return the bucket count if the plan reads a single table bucketed by ``key``, else None."""
    source, *other_sources = _get_plan_leaves(df)
    if (
        other_sources
        or source.nodeName() != "LogicalRelation"
        or source.catalogTable().isEmpty()
    ):
        return None
    bucket_spec = source.catalogTable().get().bucketSpec()
    if (
        bucket_spec.isEmpty()
        or bucket_spec.get().bucketColumnNames().mkString(",") != key
    ):
        return None
    return bucket_spec.get().numBuckets()


def groups_fit_in_memory(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every group is known to be small enough to fit in memory."""
    if is_small_input(df):
        return True
    return (
        df.groupBy(*keys).count().filter(f"count > {MAX_GROUP_ROWS.of(df)}").isEmpty()
    )


def join_lookup(
    facts_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts, which may have hot keys, to a lookup table of any size with one row per key.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from
    a shuffle. A lookup table that was just grouped by the join key does not, hence the rebalance.
    """
    return facts_df.join(
        lookup_df if is_small_input(facts_df) else lookup_df.hint("rebalance"),
        list(on),
        how,
    )


def join_group_aggregates(
    facts_df: DataFrame,
    aggregates_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    count: int | None = None,
) -> DataFrame:
    """Join per-group aggregates back to the fact rows using null-safe key equality.

    The aggregate rows are counted, unless ``count`` is given, and broadcast if within the limit
    to avoid shuffling the facts. Otherwise, a shuffle join with skew handling is used.
    """
    if not is_small_input(facts_df):
        if count is None:
            aggregates_df, metrics = checkpoint_with_metrics(
                aggregates_df, rows="count(*)"
            )
            count = metrics["rows"]
        can_broadcast = count <= MAX_BROADCAST_ROWS.of(facts_df)
        aggregates_df = (
            F.broadcast(aggregates_df)
            if can_broadcast
            else aggregates_df.hint("rebalance")
        )
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined_df = facts_df.join(
        aggregates_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*key_aliases.values())


def get_broadcast_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the distinct keys with a broadcast hint, or None if they exceed the row limit."""
    max_rows = MAX_BROADCAST_ROWS.of(df)
    keys_df, metrics = checkpoint_with_metrics(
        df.select(key).distinct().limit(max_rows + 1), rows="count(*)"
    )
    return F.broadcast(keys_df) if metrics["rows"] <= max_rows else None


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by keys. Small inputs get one partition per core instead of being coalesced."""
    if is_small_input(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
    return df.repartition(*keys)


def rebalance_for_write(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Co-locate the rows of each output partition, splitting oversized partitions."""
    return (
        repartition_by_keys(df, keys)
        if is_small_input(df)
        else df.hint("rebalance", *keys)
    )


def repartition_by_period_range(
    df: DataFrame, period_column: str, group_column: str, split_by: str
) -> DataFrame:
    """Range-partition by ``period_column`` and ``group_column`` into equally sized partitions.

    A rebalance spreads every group of a large partition across all its splits, which multiplies
    the output files per group. Here a group is split, by a hash of ``split_by``, only at partition
    boundaries. Per-period row counts are collected to the driver; the calendar bounds their number.
    """
    keys = (period_column, group_column)
    if is_small_input(df):
        return repartition_by_keys(df, keys)
    counts_df = aggregate(df, keys, _rows="count(*)")
    labelled_df = with_columns(
        counts_df, _period=f"coalesce(string({period_column}), '')"
    )
    sizes_df, totals = checkpoint_with_metrics(
        labelled_df, groups="count(*)", rows="sum(_rows)"
    )
    if not totals["rows"]:
        return df
    rows_by_period = dict(
        sorted(aggregate(sizes_df, ["_period"], rows="sum(_rows)").collect())
    )
    end_offsets = dict(
        zip(rows_by_period, map(str, accumulate(rows_by_period.values())), strict=True)
    )
    remaining_rows_expr = (
        f"sum(_rows) OVER (PARTITION BY _period ORDER BY {group_column} DESC)"
    )
    start_offset_expr = (
        f"bigint({map_lookup('_period', end_offsets)}) - {remaining_rows_expr}"
    )
    offsets_df = project(sizes_df, *keys, "_rows", _start=start_offset_expr)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(
        totals["rows"] / _WIDE_ROWS_PER_TASK / parallelism
    )
    partition_id_expr = f"int((_start + pmod(xxhash64({split_by}), _rows)) * {num_partitions} DIV {totals['rows']})"
    joined_df = join_group_aggregates(df, offsets_df, keys, count=totals["groups"])
    return joined_df.repartitionById(num_partitions, F.expr(partition_id_expr)).drop(
        "_rows", "_start"
    )


def repartition_by_bytes(df: DataFrame, row_count: int, total_bytes: int) -> DataFrame:
    """Repartition small rows by the ``total_bytes`` they fetch, which the planner cannot see."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(min(row_count, parallelism), total_bytes // _BYTES_PER_TASK, 1)
    )


def _get_plan_leaves(df: DataFrame) -> list[JavaObject]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]
