"""Joins, prefix scans and sums that stay distributed under heavy key skew."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfpulse.frames import aggregate, with_columns, observe_metrics, project
from shelfpulse.functions.sql import comma_join
from shelfpulse.llm.blocks import map_batches
from shelfpulse.workspace import stage

_CHUNK_VALUES = 1 << 14
_TASKS_PER_SUM = 256
_CHUNK_SCHEMA = "chunk int, branch int, content binary"
_COMBINE_EXPRESSIONS = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
}


def stage_with_metrics(
    df: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``df`` in shared storage and return it with the metrics observed during the write."""
    observed, observation = observe_metrics(df, **metrics)
    return stage(observed), observation.get


def skew_join(
    facts: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join narrow rows to aggregates just grouped by ``keys``, letting Spark split skewed keys.

    Adaptive query execution only handles skew if both sides come directly from a shuffle.
    """
    return facts.join(aggregates.hint("rebalance"), list(keys), how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup with one row per key, salting by ``salt_by`` to spread keys across tasks.

    A lookup row is replicated only for the salts found in its facts, so rare keys add no overhead.
    ``facts`` is read twice.
    """
    num_salts = 4 * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = with_columns(facts, _salt=f"pmod(xxhash64({salt_by}), {num_salts})")
    replicated = lookup.join(salted.select(*keys, "_salt").distinct(), list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_preceding_aggregate(
    df: DataFrame, agg_func: str, value: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``preceding``: the ``sum`` or ``max`` of ``value`` over the earlier rows of a group.

    The ``slice`` column must split each group into contiguous ranges of ``order``; it is dropped
    from the result. One window runs within each slice and another over a group's slice totals, so
    no task processes a whole group. ``df`` is read twice.
    """
    slice_keys = [*keys, "slice"]

    def build_window_expr(
        expr: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        window = f"PARTITION BY {comma_join(partition_by)} ORDER BY {comma_join(order_by)} {window_frame}"
        return f"{agg_func}({expr}) OVER ({window})"

    totals = aggregate(df, slice_keys, _total=f"{agg_func}({value})")
    prior_totals = project(
        totals, *slice_keys, _carried=build_window_expr("_total", keys, ["slice"])
    )
    preceding = _COMBINE_EXPRESSIONS[agg_func].format(
        "_carried", build_window_expr(value, slice_keys, order)
    )
    return with_columns(df.join(prior_totals, slice_keys), preceding=preceding).drop(
        "_carried", "slice"
    )


def with_running_total(
    df: DataFrame, value: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``preceding``: the sum of ``value`` over the earlier rows of a group, for any ordering.

    Range partitions serve as the slices. They are materialised because their bounds are sampled.
    """
    sliced = with_columns(
        df.repartitionByRange(*keys, *order), slice="spark_partition_id()"
    )
    return with_preceding_aggregate(stage(sliced), "sum", value, keys, order)


def tree_sum(
    df: DataFrame, compute: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``compute`` returns for each partition.

    They are tree-aggregated in chunks on the executors; only the total is collected to the driver.
    """

    def compute_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = compute(batches).astype(float, copy=False)
        for chunk, start in enumerate(range(0, size, _CHUNK_VALUES)):
            if (values := vector[start : start + _CHUNK_VALUES]).any():
                yield pa.record_batch(
                    {"chunk": np.int32([chunk]), "content": [values.tobytes()]}
                )

    def sum_chunks(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py()) for part in rows["content"])
        content = pa.array([total.tobytes()])
        return rows.select(["chunk", "branch"])[:1].append_column("content", content)

    partial_sums = map_batches(df, compute_chunks, "chunk int, content binary")
    partial_sums = with_columns(
        partial_sums, branch=f"int(spark_partition_id() div {_TASKS_PER_SUM})"
    )
    for keys in (["chunk", "branch"], ["chunk"]):
        partial_sums = partial_sums.groupBy(*keys).applyInArrow(
            sum_chunks, _CHUNK_SCHEMA
        )
    vector = np.zeros(size)
    for row in partial_sums.collect():
        values = np.frombuffer(row.content)
        vector[row.chunk * _CHUNK_VALUES :][: len(values)] = values
    return vector
