"""Ordered per-product window functions that stay parallel under data skew.

A window processes all rows of a key in one task, so hot keys are split into blocks of consecutive
rows. Each block is a separate window partition and receives only what it needs from the preceding
blocks: their trailing rows or their totals.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from shelfpulse.frames import (
    aggregate,
    with_columns,
    project,
    top_n_per_group,
    union_sources,
)
from shelfpulse.functions.sql import comma_join
from shelfpulse.metrics import WEEK_COLUMNS
from shelfpulse.sizing import MAX_GROUP_ROWS, join_group_aggregates, is_small_input
from shelfpulse.workspace import checkpoint_with_metrics, stage

BLOCK_COLUMN = "_block"
_SAMPLES_PER_BLOCK = 100


@dataclass(frozen=True)
class SeriesSpec:
    """Time series definition: ``keys`` identify a series and ``period`` orders it.

    ``row_id`` is a unique integer column that orders rows within a period. Without it, a series
    has one row per period, so the calendar bounds its length and no key can be hot. ``is_cut``
    and ``hot_rows`` are set by ``split_hot_keys``.
    """

    keys: tuple[str, ...] = ("asin",)
    period: tuple[str, ...] = WEEK_COLUMNS
    row_id: str | None = "row_id"
    is_cut: bool = False
    hot_rows: DataFrame | None = field(default=None, compare=False)

    @property
    def order(self) -> tuple[str, ...]:
        return (*self.period, self.row_id) if self.row_id else self.period


PRODUCT_SERIES = SeriesSpec()


def window(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {comma_join(keys)} ORDER BY {comma_join(order_by)}"


def split_hot_keys(
    df: DataFrame, series: SeriesSpec, input_columns: Sequence[str]
) -> tuple[DataFrame, SeriesSpec]:
    """Split hot keys once for a chain of window operations that read only ``input_columns``.

    Pass the returned DataFrame and spec through the chain, then drop ``BLOCK_COLUMN``. Hot-key rows
    are staged so overlap rows and carried totals can be derived without recomputing earlier windows.
    """
    blocked_df, hot_rows = _assign_blocks(df, series)
    if hot_rows is not None:
        required_columns = dict.fromkeys(
            (*series.keys, BLOCK_COLUMN, *series.order, *input_columns)
        )
        hot_rows = stage(hot_rows.select(*required_columns))
    return blocked_df, replace(series, is_cut=True, hot_rows=hot_rows)


def add_lookback_columns(
    df: DataFrame,
    series: SeriesSpec,
    input_columns: Sequence[str],
    lookback: int,
    build_exprs: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Add window columns that read ``input_columns`` from at most ``lookback`` preceding rows.

    ``build_exprs`` takes a SQL window specification and returns expressions keyed by column name.
    """
    blocked_df, hot_rows = _assign_blocks(df, series)
    if hot_rows is None:
        return with_columns(df, **build_exprs(window(series.keys, series.order)))
    overlap_rows = _build_overlap_rows(
        hot_rows, series, input_columns, max(lookback, 1)
    )
    padded_df = union_sources(blocked_df, with_columns(overlap_rows, _borrowed="true"))
    result_df = with_columns(
        padded_df, **build_exprs(window((*series.keys, BLOCK_COLUMN), series.order))
    )
    return result_df.filter("_borrowed IS NULL").drop(
        "_borrowed", *_get_block_columns_to_drop(series)
    )


def add_running_totals(
    df: DataFrame, series: SeriesSpec, levels: Sequence[str], amounts: Mapping[str, str]
) -> DataFrame:
    """Add ``<amount>_<level>`` running totals that reset at each period boundary of the level.

    ``levels`` are nested period columns, coarsest first, so they can share a single sort. The
    amounts must not be null.
    """
    blocked_df, hot_rows = _assign_blocks(df, series)

    def build_running_sums(
        keys: Sequence[str], value_exprs: Mapping[str, str], frame_end: str
    ) -> dict[str, str]:
        return {
            f"{name}_{level}": (
                f"sum({expr}) OVER ("
                f"{window((*keys, *levels[:depth]), (*levels[depth:], *series.order))} "
                f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
            )
            for depth, level in enumerate(levels, start=1)
            for name, expr in value_exprs.items()
        }

    if hot_rows is None:
        return with_columns(
            df, **build_running_sums(series.keys, amounts, "CURRENT ROW")
        )

    block_key = (*series.keys, BLOCK_COLUMN)
    block_sums = aggregate(
        hot_rows,
        (*block_key, *levels, *series.period),
        **{series.row_id: f"min({series.row_id})"},
        **{name: f"sum({amount})" for name, amount in amounts.items()},
    )
    offset_exprs = build_running_sums(
        series.keys, {name: name for name in amounts}, "1 PRECEDING"
    )
    offsets = project(
        block_sums,
        *block_key,
        **{f"_carried{n}": expr for n, expr in offset_exprs.items()},
    )
    local_totals = with_columns(
        join_group_aggregates(blocked_df, offsets, block_key),
        **build_running_sums(block_key, amounts, "CURRENT ROW"),
    )
    result_df = with_columns(
        local_totals, **{n: f"{n} + coalesce(_carried{n}, 0)" for n in offset_exprs}
    )
    return result_df.drop(
        *_get_block_columns_to_drop(series),
        *(f"_carried{name}" for name in offset_exprs),
    )


def _get_block_columns_to_drop(series: SeriesSpec) -> tuple[str, ...]:
    """Return the block column, unless chained window operations still need it."""
    return () if series.is_cut else (BLOCK_COLUMN,)


def _assign_blocks(
    df: DataFrame, series: SeriesSpec
) -> tuple[DataFrame, DataFrame | None]:
    """Return the DataFrame with block IDs on hot-key rows, and those rows (None if no key is hot).

    A block is one period of a key, or a row ID range within that period.
    """
    if series.is_cut:
        return df, series.hot_rows
    if series.row_id is None or is_small_input(df):
        return df, None
    bounds, block_stats = checkpoint_with_metrics(
        _compute_block_bounds(df, series),
        all="sum(size(_bounds) + 1)",
        most="max(size(_bounds))",
    )
    if not block_stats["all"]:
        return df, None
    hot_keys = with_columns(bounds.select(*series.keys).distinct(), _slice="0")
    joined_df = join_group_aggregates(
        df, hot_keys, series.keys, count=block_stats["all"]
    )
    joined_df = join_group_aggregates(
        joined_df, bounds, (*series.keys, *series.period), count=block_stats["all"]
    )
    # Unroll the binary search so it stays within whole-stage codegen.
    for step in (1 << bit for bit in reversed(range(block_stats["most"].bit_length()))):
        reached_bound = f"get(_bounds, _slice + {step - 1}) <= {series.row_id}"
        joined_df = with_columns(
            joined_df, _slice=f"_slice + if({reached_bound}, {step}, 0)"
        )
    block_id = f"concat_ws('/', {comma_join(f'string({column})' for column in (*series.period, '_slice'))})"
    blocked_df = with_columns(
        joined_df, **{BLOCK_COLUMN: f"nvl2(_slice, {block_id}, NULL)"}
    ).drop("_slice", "_bounds")
    return blocked_df, blocked_df.filter(f"{BLOCK_COLUMN} IS NOT NULL")


def _compute_block_bounds(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Return the sorted row IDs at which a new block starts, per hot key and period.

    The bounds are sample quantiles, so blocks are roughly equal in size regardless of the ID
    distribution. Sampling only affects partitioning, not the results.
    """
    max_rows = MAX_GROUP_ROWS.of(df)
    samples_per_block = min(_SAMPLES_PER_BLOCK, max_rows)
    sample_df = stage(
        df.select(*series.keys, *series.order).sample(
            samples_per_block / max_rows, seed=0
        )
    )
    hot_keys = (
        sample_df.groupBy(*series.keys).count().filter(f"count > {samples_per_block}")
    )
    period_key = (*series.keys, *series.period)
    ranked_df = with_columns(
        join_group_aggregates(sample_df, hot_keys, series.keys, "left_semi"),
        _place=f"row_number() OVER ({window(period_key, [series.row_id])})",
    )
    block_starts = f"sort_array(collect_list(if(_place % {samples_per_block} = 0, {series.row_id}, NULL)))"
    return aggregate(ranked_df, period_key, _bounds=block_starts)


def _build_overlap_rows(
    hot_rows: DataFrame, series: SeriesSpec, input_columns: Sequence[str], lookback: int
) -> DataFrame:
    """Copy the ``lookback`` rows preceding each block and tag them with that block's ID.

    Those rows are always among the last ``lookback`` rows of earlier blocks, so only these
    trailing rows of a hot key are shuffled to a single task.
    """
    block_key = (*series.keys, BLOCK_COLUMN)
    payload_columns = (*series.order, *input_columns)
    hot_rows = hot_rows.selectExpr(*block_key, *payload_columns)
    trailing_rows = top_n_per_group(
        hot_rows, block_key, [f"{c} DESC" for c in series.order], lookback, "_from_end"
    )
    key_window = window(series.keys, series.order)
    lookback_df = with_columns(
        trailing_rows,
        _opens_block=f"lag(_block) OVER ({key_window}) != _block",
        _before=(
            f"collect_list(struct({comma_join(payload_columns)})) "
            f"OVER ({key_window} ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING)"
        ),
    )
    return lookback_df.filter("_opens_block").selectExpr(*block_key, "inline(_before)")
