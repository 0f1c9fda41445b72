"""Jobs that start from the typed weekly table instead of raw exports."""

from pyspark.sql import DataFrame

from shelfpulse.frames import aggregate, with_columns, project
from shelfpulse.metrics import CRITICAL_METRICS, WEEK_COLUMNS, get_available_metrics
from shelfpulse.operators import quality, statistics, status, summaries
from shelfpulse.operators.anomalies import add_anomaly_flags, moments
from shelfpulse.operators.commentary import add_commentary
from shelfpulse.operators.issues import top_issues
from shelfpulse.operators.percentiles import compute_group_statistics
from shelfpulse.operators.temporal import add_row_changes
from shelfpulse.plans.sections import ISSUE_COLUMNS, run_stamp
from shelfpulse.rules import DEFAULT_RULES, Rules
from shelfpulse.sinks.editions import Editions, periods_of
from shelfpulse.sinks.files import write_tables
from shelfpulse.sinks.reports import label_weeks, publish_reports
from shelfpulse.workspace import stage


def analyze_performance(
    weekly: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Write rows with statuses and flags, plus weekly findings, statistics and status counts.

    All weekly results come from a single aggregation. Totals rows are only used in the quality
    checks, so their metrics are set to null after those checks.
    """
    metrics = get_available_metrics(weekly, CRITICAL_METRICS)
    checks = quality.quality_checks(weekly)
    metric_cols = [metric.column for metric in metrics]
    rated_cols = status.get_rated_columns(weekly, rules)
    totals_masks = {column: f"nvl2(asin, {column}, NULL)" for column in metric_cols}
    agg_exprs = (
        quality.quality_measures(checks)
        | statistics.build_summary_aggregates(metrics, counted="asin")
        | status.build_status_aggregates(rated_cols, rules, among="asin IS NOT NULL")
        | moments(metric_cols)
    )
    checked_df = with_columns(
        quality.mark_failures(quality.mark_repeats(weekly, WEEK_COLUMNS), checks),
        **totals_masks,
    )
    weekly_stats = stage(
        compute_group_statistics(checked_df, WEEK_COLUMNS, metric_cols, [50], agg_exprs)
    )
    non_empty_stats = weekly_stats.filter("total_rows > 0")
    flagged_df = add_anomaly_flags(
        status.add_statuses(weekly, rules), rules, figures=weekly_stats
    )
    return write_tables(
        output_dir,
        detail=quality.add_quality_flag(flagged_df),
        quality_findings=quality.quality_rows(weekly_stats, checks, WEEK_COLUMNS),
        statistics=statistics.unpivot_summary(non_empty_stats, metrics, WEEK_COLUMNS),
        status_counts=status.unpivot_status_counts(
            non_empty_stats, rated_cols, WEEK_COLUMNS
        ),
    )


def summarize_weeks(
    products: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Write each week's executive ``summary`` together with its ``top_issues``."""
    issues = top_issues(add_row_changes(products), rules)
    return write_tables(
        output_dir,
        summary=summaries.executive_summary(products, rules),
        top_issues=add_commentary(issues).selectExpr(*WEEK_COLUMNS, *ISSUE_COLUMNS),
    )


def publish_weeks(
    products: DataFrame, reports: Editions, rules: Rules = DEFAULT_RULES
) -> None:
    """Publish weekly status detail, summaries and run logs per vendor and for the portfolio."""
    detail = summaries.fan_out(status.add_statuses(products, rules))
    report_keys = (*WEEK_COLUMNS, *summaries.AUDIENCE)
    summary = aggregate(
        detail,
        report_keys,
        rows_processed="count(*)",
        **summaries.TOTALS,
        mean_net_ppm="avg(net_ppm)",
        red_margins=summaries.margins_rated("RED", rules),
    )
    run_log = project(summary, *report_keys, "rows_processed", **run_stamp(rules))
    sections = {"detail": detail, "summary": summary, "run_log": run_log}
    publish_reports(reports, sections, periods_of(label_weeks(products)))
