"""Measure how long products stayed RED or AMBER for each rule across the full history."""

from pyspark.sql import DataFrame

from shelfpulse.frames import aggregate, with_columns, project
from shelfpulse.functions import dates
from shelfpulse.functions.arithmetic import RATIO_DIGITS, relative_change, round_half_up
from shelfpulse.functions.sql import case_when, comma_join, record, text, texts
from shelfpulse.metrics import ARCHIVED_METRICS, WEEK_COLUMNS
from shelfpulse.operators.history import standing_values
from shelfpulse.operators.status import rag_status_expr
from shelfpulse.rules import DEFAULT_RULES, InvalidRuleError, Rules

# A series has one current value per week, so rewrites do not grow its window partition.
_SERIES_KEYS = ("asin", "metric_name")


def find_status_episodes(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per maximal run of consecutive weeks in which a measure is RED or AMBER.

    Measures are the archived metrics and their week-over-week changes, limited to those with a
    rule. ``outcome`` is ``recovered`` if the next week is GREEN, ``open`` if the measure has no
    later value, and ``interrupted`` if it resumes after a gap. Invalid ISO weeks are dropped.
    """
    week_window = (
        f"OVER (PARTITION BY {comma_join(_SERIES_KEYS)}, measure ORDER BY week_start)"
    )
    status_cases = (
        (f"measure = {text(m)}", rag_status_expr("value", t))
        for m, t in rules.thresholds.items()
    )
    status_df = with_columns(
        _compute_measures(history, rules),
        status=case_when(*status_cases),
        next_week=f"lead(week_start) {week_window}",
    )
    # Gaps and islands: subtracting row_number() weeks maps consecutive weeks to the same date.
    runs = with_columns(
        status_df.filter("status != 'GREEN'"),
        run=f"date_sub(week_start, 7 * row_number() {week_window})",
    )
    lower_is_better = [
        m for m, rule in rules.thresholds.items() if not rule.higher_is_better
    ]
    next_observed_week = "max_by(next_week, week_start)"
    episodes = aggregate(
        runs,
        (*_SERIES_KEYS, "measure", "run"),
        first_week="min(week_start)",
        last_week="max(week_start)",
        week_count="int(count(*))",
        red_weeks="int(count_if(status = 'RED'))",
        worst_value=f"if(measure IN ({texts(lower_is_better) or 'NULL'}), max(value), min(value))",
        outcome=case_when(
            (f"{next_observed_week} IS NULL", "'open'"),
            (f"datediff({next_observed_week}, max(week_start)) = 7", "'recovered'"),
            otherwise="'interrupted'",
        ),
    )
    return episodes.drop("metric_name", "run")


def _compute_measures(history: DataFrame, rules: Rules) -> DataFrame:
    """Return the ``value`` of each ``measure`` per product and week, rounded to nine decimals."""
    sources = {
        metric.column: (metric.name, "metric_value") for metric in ARCHIVED_METRICS
    }
    sources |= {metric.change(): (metric.name, "change") for metric in ARCHIVED_METRICS}
    sources = {
        name: source for name, source in sources.items() if name in rules.thresholds
    }
    if not sources:
        raise InvalidRuleError("no threshold applies to an archived metric")
    metrics = sorted({metric for metric, _ in sources.values()})
    current_df = standing_values(history.filter(f"metric_name IN ({texts(metrics)})"))
    dated_df = with_columns(
        current_df, week_start=dates.week_start(*WEEK_COLUMNS)
    ).filter("week_start IS NOT NULL")
    week_window = f"OVER (PARTITION BY {comma_join(_SERIES_KEYS)} ORDER BY week_start)"
    is_consecutive = f"datediff(week_start, lag(week_start) {week_window}) = 7"
    lagged_df = with_columns(
        dated_df,
        previous=f"if({is_consecutive}, lag(metric_value) {week_window}, NULL)",
    )

    def build_measure_array(metric: str) -> str:
        measures = (
            (name, value)
            for name, (source, value) in sources.items()
            if source == metric
        )
        return f"array({comma_join(record(measure=text(name), value=value) for name, value in measures)})"

    measures_expr = case_when(
        *(
            (f"metric_name = {text(metric)}", build_measure_array(metric))
            for metric in metrics
        )
    )
    changes_df = with_columns(
        lagged_df, change=relative_change("metric_value", "previous")
    )
    measures_df = project(
        changes_df, *_SERIES_KEYS, "week_start", f"inline({measures_expr})"
    )
    return with_columns(
        measures_df.filter("value IS NOT NULL"),
        value=round_half_up("value", RATIO_DIGITS),
    )
