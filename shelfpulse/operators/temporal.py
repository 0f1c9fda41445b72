"""Period changes, trailing windows and to-date metrics for each product's time series.

Windows are row-based, so they span missing weeks; use ``history.add_calendar_changes`` for exact
calendar comparisons. Unless there are hot keys, chaining these operators needs only one shuffle.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from shelfpulse.frames import (
    MissingColumns,
    aggregate,
    quoted_columns,
    with_columns,
    has_column,
    project,
    stack,
)
from shelfpulse.functions.arithmetic import snap_to_zero, relative_change, round_half_up
from shelfpulse.functions.sql import comma_join, text
from shelfpulse.metrics import CRITICAL_METRICS, Metric, get_available_metrics
from shelfpulse.operators.calendars import (
    add_calendar_periods,
    add_week_start,
    infer_week_year,
)
from shelfpulse.operators.series import (
    BLOCK_COLUMN,
    PRODUCT_SERIES,
    SeriesSpec,
    split_hot_keys,
    add_lookback_columns,
    add_running_totals,
    window,
)
from shelfpulse.sizing import join_lookup

TRAILING_WEEKS = (4, 12)
# Calendar grains, coarsest first, with the suffixes of their to-date and change columns.
TO_DATE_SUFFIXES = {"year": "ytd", "quarter": "qtd", "month": "mtd"}
PERIOD_CHANGE_SUFFIXES = {"year": "yoy", "quarter": "qoq", "month": "mom"}


def add_row_changes(
    df: DataFrame,
    metrics: Sequence[Metric] = CRITICAL_METRICS,
    series: SeriesSpec = PRODUCT_SERIES,
) -> DataFrame:
    """Add each metric's previous value and its ``_wow`` change from the previous row."""
    metrics = get_available_metrics(df, metrics)
    return _add_lookback_metrics(df, series, metrics, compared=metrics)


def add_trailing_windows(
    df: DataFrame,
    metrics: Sequence[Metric] = CRITICAL_METRICS,
    series: SeriesSpec = PRODUCT_SERIES,
    window_sizes: Sequence[int] = TRAILING_WEEKS,
    extra_avg_metrics: Collection[Metric] = (),
) -> DataFrame:
    """Add ``<metric>_l4w`` etc.: rolling means for rates and ``extra_avg_metrics``, else sums."""
    return _add_lookback_metrics(
        df,
        series,
        get_available_metrics(df, metrics),
        (),
        window_sizes,
        extra_avg_metrics,
    )


def _add_lookback_metrics(
    df: DataFrame,
    series: SeriesSpec,
    metrics: Sequence[Metric],
    compared: Sequence[Metric],
    window_sizes: Sequence[int] = (),
    extra_avg_metrics: Collection[Metric] = (),
) -> DataFrame:
    """Add changes for ``compared`` and trailing windows for ``metrics`` in one lookback pass."""

    def trailing_exprs(window_spec: str) -> dict[str, str]:
        return {
            f"{metric.column}_l{size}w": (
                f"{'avg' if metric.is_rate or metric in extra_avg_metrics else 'sum'}({metric.column}) "
                f"OVER ({window_spec} ROWS {size - 1} PRECEDING)"
            )
            for metric in metrics
            for size in window_sizes
        }

    def window_exprs(window_spec: str) -> dict[str, str]:
        return {
            m.previous: f"lag({m.column}) OVER ({window_spec})" for m in compared
        } | trailing_exprs(window_spec)

    lookback_rows = max(window_sizes, default=2) - 1
    return with_columns(
        add_lookback_columns(
            df,
            series,
            [metric.column for metric in metrics],
            lookback_rows,
            window_exprs,
        ),
        **{m.change(): relative_change(m.column, m.previous) for m in compared},
        **{name: snap_to_zero(name) for name in trailing_exprs("")},
    )


def add_to_date_metrics(
    df: DataFrame,
    series: SeriesSpec,
    metrics: Sequence[Metric] = CRITICAL_METRICS,
    extra_avg_metrics: Collection[Metric] = (),
) -> DataFrame:
    """Add ``_mtd``, ``_qtd`` and ``_ytd`` to a series whose period is one non-null date column.

    Where the metric is null, a running sum is null, while a running mean is carried forward.
    """
    metrics = get_available_metrics(df, metrics)
    avg_metrics = [
        metric for metric in metrics if metric.is_rate or metric in extra_avg_metrics
    ]
    (date_col,) = series.period
    amount_exprs = {f"_sum_{m.column}": f"coalesce({m.column}, 0)" for m in metrics}
    amount_exprs |= {
        f"_count_{m.column}": f"int({m.column} IS NOT NULL)" for m in avg_metrics
    }
    period_cols = list(_period_start_exprs(date_col))
    totals = add_running_totals(
        _add_period_starts(df, date_col), series, period_cols, amount_exprs
    )
    is_double = {name.lower(): dtype == "double" for name, dtype in df.dtypes}

    def period_to_date_expr(metric: Metric, grain: str) -> str:
        total = f"_sum_{metric.column}__{grain}"
        if metric in avg_metrics:
            return snap_to_zero(f"try_divide({total}, _count_{metric.column}__{grain})")
        total = snap_to_zero(total) if is_double[metric.column] else total
        return f"if({metric.column} IS NULL, NULL, {total})"

    metric_exprs = {
        f"{metric.column}_{suffix}": period_to_date_expr(metric, grain)
        for metric in metrics
        for grain, suffix in reversed(TO_DATE_SUFFIXES.items())
    }
    return project(totals, *quoted_columns(df, without=metric_exprs), **metric_exprs)


def add_period_changes(
    df: DataFrame,
    series: SeriesSpec,
    metrics: Sequence[Metric] = CRITICAL_METRICS,
    digits: int | None = None,
) -> DataFrame:
    """Add ``_mom``, ``_qoq`` and ``_yoy`` to a series whose period is one date column.

    The full period containing each row is compared with the previous non-empty period. Period
    values are totals, or means for rates and prices, rounded to ``digits`` if given.
    """
    metrics = get_available_metrics(df, metrics)
    (date_col,) = series.period
    if series.row_id is None:
        sum_count_exprs = {
            m: (m.column, f"int({m.column} IS NOT NULL)") for m in metrics
        }
        return _compare_periods(df, series.keys, date_col, sum_count_exprs, digits)
    monthly_totals = _compute_monthly_totals(df, series, metrics)
    sum_count_exprs = {m: (f"_sum_{m.column}", f"_count_{m.column}") for m in metrics}
    changes = _compare_periods(
        monthly_totals, series.keys, "_first_day", sum_count_exprs, digits
    ).selectExpr(
        *series.keys,
        "_first_day",
        *(
            metric.change(suffix)
            for metric in metrics
            for suffix in reversed(PERIOD_CHANGE_SUFFIXES.values())
        ),
    )
    keyed_df = with_columns(df, _first_day=f"trunc({date_col}, 'month')")
    return join_lookup(keyed_df, changes, [*series.keys, "_first_day"]).drop(
        "_first_day"
    )


def add_period_metrics(
    df: DataFrame,
    series: SeriesSpec,
    metrics: Sequence[Metric] = CRITICAL_METRICS,
    extra_avg_metrics: Collection[Metric] = (),
    digits: int | None = None,
) -> DataFrame:
    """Apply ``add_period_changes`` and ``add_to_date_metrics`` with a single shared sort."""
    (date_col,) = series.period
    changes = add_period_changes(
        _add_period_starts(df, date_col), series, metrics, digits
    )
    return add_to_date_metrics(changes, series, metrics, extra_avg_metrics).drop(
        *_period_start_exprs(date_col)
    )


def compute_period_over_period(
    df: DataFrame, series: SeriesSpec, metrics: Sequence[Metric] = CRITICAL_METRICS
) -> DataFrame:
    """Return the change from the previous non-empty period per series, grain, period and metric."""
    metrics = get_available_metrics(df, metrics)
    monthly_totals = _compute_monthly_totals(df, series, metrics)
    by_grain = stack(
        monthly_totals,
        monthly_totals.columns,
        (
            {"grain": text(g), "period_start": f"trunc(_first_day, '{g}')"}
            for g in PERIOD_CHANGE_SUFFIXES
        ),
    )
    group_keys = (*series.keys, "grain", "period_start")
    agg_exprs = {
        m.column: snap_to_zero(
            _period_value_expr(m, f"sum(_sum_{m.column})", f"sum(_count_{m.column})")
        )
        for m in metrics
    }
    period_values = aggregate(by_grain, group_keys, **agg_exprs)
    window_spec = window((*series.keys, "grain"), ["period_start"])
    unpivoted_df = stack(
        with_columns(
            period_values,
            **{m.previous: f"lag({m.column}) OVER ({window_spec})" for m in metrics},
        ),
        group_keys,
        (
            {
                "metric": text(m.name),
                "period_value": m.column,
                "previous_value": m.previous,
            }
            for m in metrics
        ),
    )
    return with_columns(
        unpivoted_df,
        period_change=snap_to_zero(relative_change("period_value", "previous_value")),
    )


def add_temporal_metrics(
    df: DataFrame,
    metrics: Sequence[Metric] = CRITICAL_METRICS,
    series: SeriesSpec = PRODUCT_SERIES,
    overwrite: bool = False,
    base_year: int | None = None,
    date_col: str | None = None,
) -> DataFrame:
    """Add dates, changes, trailing windows and to-date metrics.

    Rows are dated by their week, or by ``date_col`` if given. A table with week numbers but no
    ``week_year`` requires ``base_year``, the year of its first delivery. Calendar metrics are
    null for rows without a date. Existing columns are preserved unless ``overwrite``
    is set.
    """
    metrics = get_available_metrics(df, metrics)
    backup_cols = {f"_own_{i}": column for i, column in enumerate(quoted_columns(df))}
    restore_exprs = {} if overwrite else dict(zip(df.columns, backup_cols, strict=True))
    df = with_columns(df, **backup_cols)
    if date_col is None:
        dated_df = with_columns(
            add_week_start(_ensure_week_year(df, base_year)), _day="week_start"
        )
    else:
        dated_df = with_columns(df, _day=f"date({date_col})")
        series = replace(series, period=("_day",))
    calendar_cols = ("_day", *_period_start_exprs("_day"))
    input_cols = (*calendar_cols, *(metric.column for metric in metrics))
    series_df, series = split_hot_keys(
        _add_period_starts(dated_df, "_day"), series, input_cols
    )
    series_df = _add_lookback_metrics(
        add_calendar_periods(series_df, "_day"),
        series,
        metrics,
        metrics,
        TRAILING_WEEKS,
    )
    metrics_df = add_period_metrics(
        series_df, replace(series, period=("_day",)), metrics
    )
    null_date_masks = {
        name: f"if(_day IS NULL, NULL, {name})"
        for name in (
            f"{m.column}_{suffix}"
            for m in metrics
            for suffix in TO_DATE_SUFFIXES.values()
        )
    }
    return with_columns(
        with_columns(metrics_df, **null_date_masks), **restore_exprs
    ).drop(*backup_cols, *calendar_cols, BLOCK_COLUMN)


def _ensure_week_year(weekly: DataFrame, base_year: int | None) -> DataFrame:
    if has_column(weekly, "week_year"):
        return weekly
    if base_year is None:
        raise MissingColumns(
            "a table without week_year needs a base year or a date column"
        )
    return infer_week_year(weekly, base_year)


def _period_start_exprs(date_col: str) -> dict[str, str]:
    return {
        f"_{grain}": f"trunc({date_col}, '{grain}')" for grain in PERIOD_CHANGE_SUFFIXES
    }


def _add_period_starts(df: DataFrame, date_col: str) -> DataFrame:
    """Add the period start columns unless all exist, so Spark can reuse a sort on them."""
    start_exprs = _period_start_exprs(date_col)
    return (
        df if set(start_exprs) <= set(df.columns) else with_columns(df, **start_exprs)
    )


def _period_value_expr(metric: Metric, total: str, count: str) -> str:
    return total if metric.is_additive else f"try_divide({total}, {count})"


def _compute_monthly_totals(
    df: DataFrame, series: SeriesSpec, metrics: Sequence[Metric]
) -> DataFrame:
    """Aggregate sums and counts per series and month, reducing even hot keys to a few rows."""
    (date_col,) = series.period
    monthly_totals = aggregate(
        with_columns(
            df.filter(f"{date_col} IS NOT NULL"),
            _first_day=f"trunc({date_col}, 'month')",
        ),
        (*series.keys, "_first_day"),
        **{f"_sum_{metric.column}": f"sum({metric.column})" for metric in metrics},
        **{f"_count_{metric.column}": f"count({metric.column})" for metric in metrics},
    )
    return monthly_totals.repartition(*series.keys)


def _compare_periods(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    sum_count_exprs: Mapping[Metric, tuple[str, str]],
    digits: int | None,
) -> DataFrame:
    """Compute period changes from per-row sums and counts using only window functions.

    Each period's values are forward-filled from its last row. All windows share one sort order,
    which matches that of ``add_running_totals``.
    """
    period_cols = list(_period_start_exprs(date_col))
    value_exprs = {}
    previous_exprs = {}
    change_exprs = {}
    for depth, suffix in enumerate(PERIOD_CHANGE_SUFFIXES.values(), start=1):
        period_window = window(
            (*keys, *period_cols[:depth]), (*period_cols[depth:], date_col)
        )
        over_period = f"OVER ({period_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        value_exprs[f"_last_day_{suffix}"] = f"max({date_col}) {over_period}"
        for metric, (amount, count) in sum_count_exprs.items():
            name = f"_{metric.change(suffix)}"
            total = f"sum({amount}) {over_period}"
            value_exprs[name] = _period_value_expr(
                metric, total, f"sum({count}) {over_period}"
            )
            operands = (name, f"_before_{suffix}.{name}")
            rounded = (
                snap_to_zero(v) if digits is None else round_half_up(v, digits)
                for v in operands
            )
            change_exprs[metric.change(suffix)] = relative_change(*rounded)
        values_struct = f"struct({comma_join(f'_{metric.change(suffix)}' for metric in sum_count_exprs)})"
        previous_exprs[f"_before_{suffix}"] = (
            f"last(if({date_col} = _last_day_{suffix}, {values_struct}, NULL), true) OVER "
            f"({window(keys, (*period_cols, date_col))} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
    comparison_df = project(
        project(_add_period_starts(df, date_col), "*", **value_exprs),
        "*",
        **previous_exprs,
    )
    return project(
        comparison_df, *quoted_columns(df, without=change_exprs), **change_exprs
    )
