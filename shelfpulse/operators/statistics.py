"""Descriptive statistics for weekly metrics, with one output row per group and metric."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfpulse.frames import aggregate, with_columns, project, stack
from shelfpulse.functions.arithmetic import (
    RATIO_DIGITS,
    snap_to_zero,
    percent,
    round_half_up,
)
from shelfpulse.functions.sql import comma_join, double, text
from shelfpulse.metrics import (
    CRITICAL_METRICS,
    WEEK_COLUMNS,
    Metric,
    get_available_metrics,
)
from shelfpulse.operators.percentiles import compute_group_statistics
from shelfpulse.operators.quality import mark_repeats
from shelfpulse.sizing import join_group_aggregates

PERCENTILE_LEVELS = (25, 50, 75, 90, 95)
# Outliers lie more than this many interquartile ranges below Q1 or above Q3.
IQR_MULTIPLIER = 1.5


def build_metric_aggregates(
    metrics: Sequence[Metric], *agg_funcs: str
) -> dict[str, str]:
    """Build aggregate expressions named ``<metric>_<function>``."""
    return {f"{m.column}_{f}": f"{f}({m.column})" for m in metrics for f in agg_funcs}


def iqr_fence_exprs(lower_quartile: str, upper_quartile: str) -> tuple[str, str]:
    scaled_iqr = f"{double(IQR_MULTIPLIER)} * ({upper_quartile} - {lower_quartile})"
    return (
        round_half_up(f"{lower_quartile} - {scaled_iqr}", RATIO_DIGITS),
        round_half_up(f"{upper_quartile} + {scaled_iqr}", RATIO_DIGITS),
    )


def compute_summary_statistics(
    df: DataFrame,
    metrics: Sequence[Metric] = CRITICAL_METRICS,
    by: Sequence[str] = WEEK_COLUMNS,
) -> DataFrame:
    """Compute row and product counts, and each metric's count, mean, median, min, max and sum."""
    metrics = get_available_metrics(df, metrics)
    columns = [metric.column for metric in metrics]
    flagged_df = mark_repeats(df, by)
    stats_df = compute_group_statistics(
        flagged_df, by, columns, [50], build_summary_aggregates(metrics)
    )
    return unpivot_summary(stats_df, metrics, by)


def build_summary_aggregates(
    metrics: Sequence[Metric], counted: str = "*"
) -> dict[str, str]:
    """Build the non-median aggregates that ``unpivot_summary`` needs, over ``mark_repeats`` output."""
    product_count = "count_if(asin IS NOT NULL AND NOT _is_repeat)"
    count_exprs = {"total_rows": f"count({counted})", "total_asins": product_count}
    return count_exprs | build_metric_aggregates(
        metrics, "count", "avg", "min", "max", "sum"
    )


def unpivot_summary(
    stats_df: DataFrame, metrics: Sequence[Metric], by: Sequence[str]
) -> DataFrame:
    suffixes = {
        "value_count": "count",
        "mean_value": "avg",
        "median_value": "p50",
        "min_value": "min",
        "max_value": "max",
        "sum_value": "sum",
    }
    long_df = _unpivot_metric_stats(
        stats_df, (*by, "total_rows", "total_asins"), metrics, suffixes
    )
    return long_df.selectExpr(*by, "metric", "total_rows", "total_asins", *suffixes)


def compute_distribution_statistics(
    df: DataFrame,
    metrics: Sequence[Metric] = CRITICAL_METRICS,
    by: Sequence[str] = WEEK_COLUMNS,
    levels: Sequence[int] = PERCENTILE_LEVELS,
) -> DataFrame:
    """Compute exact percentiles, mean, standard deviation, coefficient of variation, min and max.

    Metrics with no non-null values in a group are omitted.
    """
    metrics = get_available_metrics(df, metrics)
    agg_funcs = {
        "mean_value": "avg",
        "std_value": "stddev",
        "min_value": "min",
        "max_value": "max",
    }
    percentiles = {f"p{level}": f"p{level}" for level in levels}
    agg_exprs = build_metric_aggregates(metrics, *agg_funcs.values())
    stats_df = compute_group_statistics(
        df, by, [m.column for m in metrics], levels, agg_exprs
    )
    long_df = _unpivot_metric_stats(
        stats_df, by, metrics, percentiles | agg_funcs
    ).filter("min_value IS NOT NULL")
    long_df = with_columns(
        long_df, **{name: snap_to_zero(name) for name in percentiles | agg_funcs}
    )
    return with_columns(
        long_df, cv=snap_to_zero("try_divide(std_value, mean_value)")
    ).selectExpr(
        *by,
        "metric",
        *percentiles,
        "mean_value",
        "std_value",
        "cv",
        "min_value",
        "max_value",
    )


def compute_approx_distribution(
    df: DataFrame,
    metrics: Sequence[Metric] = CRITICAL_METRICS,
    by: Sequence[str] = WEEK_COLUMNS,
    levels: Sequence[int] = PERCENTILE_LEVELS,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles in one pass using mergeable sketches, with rank error ``1 / accuracy``."""
    metrics = get_available_metrics(df, metrics)
    probabilities = f"array({comma_join(double(level / 100) for level in levels)})"
    stats_df = aggregate(
        df,
        by,
        **build_metric_aggregates(metrics, "count", "min", "max"),
        **{
            f"{m.column}_estimates": f"percentile_approx({m.column}, {probabilities}, {accuracy:d})"
            for m in metrics
        },
    )
    exact_stats = {"value_count": "count", "min_value": "min", "max_value": "max"}
    long_df = _unpivot_metric_stats(
        stats_df, by, metrics, exact_stats | {"estimates": "estimates"}
    )
    estimates = {
        f"p{level}": f"estimates[{index}]" for index, level in enumerate(levels)
    }
    return project(
        long_df.filter("value_count > 0"), *by, "metric", *exact_stats, **estimates
    )


def count_iqr_outliers(
    df: DataFrame,
    metrics: Sequence[Metric] = CRITICAL_METRICS,
    by: Sequence[str] = WEEK_COLUMNS,
) -> DataFrame:
    """Compute each metric's IQR fences and count the values strictly outside them."""
    metrics = get_available_metrics(df, metrics)
    columns = [metric.column for metric in metrics]
    bounds = {
        f"{column}_{side}": fence
        for column in columns
        for side, fence in zip(
            ("lower", "upper"),
            iqr_fence_exprs(f"{column}_p25", f"{column}_p75"),
            strict=True,
        )
    }
    bounds_df = project(
        compute_group_statistics(df, by, columns, [25, 75]), *by, **bounds
    )
    counts_df = aggregate(
        join_group_aggregates(df, bounds_df, by),
        by,
        **build_metric_aggregates(metrics, "count"),
        **{bound: f"max({bound})" for bound in bounds},
        **{
            f"{c}_outside": f"count_if({c} < {c}_lower OR {c} > {c}_upper)"
            for c in columns
        },
    )
    suffixes = {
        "value_count": "count",
        "lower_bound": "lower",
        "upper_bound": "upper",
        "outlier_count": "outside",
    }
    long_df = _unpivot_metric_stats(counts_df, by, metrics, suffixes).filter(
        "value_count > 0"
    )
    return with_columns(
        long_df, outlier_percentage=percent("outlier_count", "value_count")
    )


def _unpivot_metric_stats(
    wide_df: DataFrame,
    id_columns: Sequence[str],
    metrics: Sequence[Metric],
    suffixes: Mapping[str, str],
) -> DataFrame:
    """Unpivot ``<metric>_<suffix>`` columns. ``suffixes`` maps each output column to its suffix."""
    return stack(
        wide_df,
        id_columns,
        (
            {"metric": text(m.name)}
            | {name: f"{m.column}_{suffix}" for name, suffix in suffixes.items()}
            for m in metrics
        ),
    )
