"""RAG status, trend, issue and commentary queries on the weekly metrics table."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.metrics import REVENUE, WEEK_COLUMNS
from shelfpulse.operators import benchmarks, commentary, issues, status
from shelfpulse.operators.temporal import add_row_changes
from shelfpulse.queries import inputs
from shelfpulse.queries import shared_sql as sql
from shelfpulse.rules import DEFAULT_RULES

_SCORE_COLUMNS = ("percentage_change", "impact_score")
_COMMENTARY_COLUMNS = ("commentary", "next_actions")


def _load_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_row_changes(inputs.read_product_weeks(spark, data_dir))


def rag_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each product row red, amber or green on margins, availability and weekly changes."""
    changes_df = _load_row_changes(spark, data_dir)
    status_columns = (
        f"{column}_rag"
        for column in status.get_rated_columns(changes_df, DEFAULT_RULES)
    )
    return status.add_statuses(changes_df).selectExpr("row_id", "asin", *status_columns)


_STATUSES = f"""
    {sql.status("net_ppm", 0.05, 0.15)} AS net_ppm_rag,
    {sql.status("ppm", 0, 0.10)} AS ppm_rag,
    {sql.status("contribution_margin", -0.10, 0.05)} AS contribution_margin_rag,
    {sql.status("fill_rate_sourceable", 0.70, 0.90)} AS fill_rate_sourceable_rag,
    {sql.status("vendor_confirmation_rate", 0.70, 0.90)} AS vendor_confirmation_rate_rag,
    {sql.status("soroos_pct", 0.20, 0.10, ">")} AS soroos_pct_rag,
    {sql.status("round(revenue_wow, 9)", -0.20, -0.10)} AS revenue_wow_rag,
    {sql.status("round(units_wow, 9)", -0.20, -0.10)} AS units_wow_rag,
    {sql.status("round(glance_views_wow, 9)", -0.25, -0.10)} AS glance_views_wow_rag"""
RAG_STATUS_SQL = f"SELECT row_id, asin, {_STATUSES} FROM {sql.ROW_CHANGES}"


def rag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count red, amber, green and unrated products per week and rule."""
    return status.count_statuses(_load_row_changes(spark, data_dir))


RAG_DISTRIBUTION_SQL = f"""
SELECT week_year, week_number, replace(rule, '_rag', '') AS measure,
    count(*) FILTER (rating = 'RED') AS red_count,
    count(*) FILTER (rating = 'AMBER') AS amber_count,
    count(*) FILTER (rating = 'GREEN') AS green_count,
    count(*) FILTER (rating = 'N/A') AS na_count,
    count(*) FILTER (rating <> 'N/A') AS rated_count
FROM (
    UNPIVOT (SELECT week_year, week_number, {_STATUSES} FROM {sql.ROW_CHANGES})
    ON COLUMNS('_rag$') INTO NAME rule VALUE rating)
GROUP BY ALL"""


def trend_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product row's revenue trend as improving, declining or stable."""
    trends_df = status.add_trend(_load_row_changes(spark, data_dir))
    return trends_df.selectExpr("row_id", "asin", *WEEK_COLUMNS, "revenue_wow", "trend")


TREND_DIRECTION_SQL = f"""
SELECT row_id, asin, week_year, week_number, revenue_wow, {sql.TREND} AS trend
FROM {sql.ROW_CHANGES}"""


def impact_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all critical metric values, including non-issues, for weight and threshold tuning."""
    scores_df = issues.impact_scores(_load_row_changes(spark, data_dir))
    return scores_df.selectExpr("row_id", "metric", "asin", *_SCORE_COLUMNS, "is_issue")


_SCORES = f"""(
    SELECT *, v AS current_value, {sql.change("v", "previous_value")} AS percentage_change,
        round(coalesce(100 * abs(percentage_change) * weight
            * CASE WHEN percentage_change > 0 THEN 0.5 ELSE 1 END, 0), 6) AS impact_score,
        if(metric = 'Net_PPM', {sql.status("v", 0.05, 0.15)}, 'N/A') AS rag_status,
        impact_score > 10 OR (metric = 'Net_PPM' AND v < 0.15) AS is_issue
    FROM (
        SELECT *, lag(v) OVER (PARTITION BY asin, metric ORDER BY week_year, week_number, row_id)
            AS previous_value
        FROM {sql.METRIC_VALUES})
    WHERE v IS NOT NULL)"""
IMPACT_SCORES_SQL = f"""
SELECT row_id, metric, asin, percentage_change, impact_score, is_issue FROM {_SCORES}"""


def detect_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-impact changes and low margins that qualify as issues."""
    issues_df = issues.detect_issues(_load_row_changes(spark, data_dir))
    value_columns = ("current_value", "previous_value")
    return issues_df.selectExpr(
        "row_id", "metric", "asin", *value_columns, *_SCORE_COLUMNS, "rag_status"
    )


DETECT_ISSUES_SQL = f"""
SELECT row_id, metric, asin, current_value, previous_value, percentage_change, impact_score,
    rag_status
FROM {_SCORES} WHERE is_issue"""


def rank_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three issues by impact score for each product row."""
    ranked_df = issues.rank_issues(_load_row_changes(spark, data_dir))
    return ranked_df.selectExpr(
        "row_id", "priority_rank", "asin", *WEEK_COLUMNS, "metric", *_SCORE_COLUMNS
    )


RANK_ISSUES_SQL = f"""
SELECT row_id,
    row_number() OVER (PARTITION BY row_id ORDER BY impact_score DESC, metric_order)::INT
        AS priority_rank,
    asin, week_year, week_number, metric, percentage_change, impact_score
FROM {_SCORES} WHERE is_issue QUALIFY priority_rank <= 3"""


def top_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top three issues by impact score across all products."""
    top_issues_df = issues.top_issues(_load_row_changes(spark, data_dir))
    issue_columns = (
        "row_id",
        "asin",
        "metric",
        "current_value",
        *_SCORE_COLUMNS,
        "rag_status",
    )
    return top_issues_df.selectExpr(*WEEK_COLUMNS, "issue_rank", *issue_columns)


TOP_ISSUES_SQL = f"""
SELECT week_year, week_number,
    row_number() OVER (PARTITION BY week_year, week_number
        ORDER BY impact_score DESC, row_id, metric_order)::INT AS issue_rank,
    row_id, asin, metric, current_value, percentage_change, impact_score, rag_status
FROM {_SCORES} WHERE is_issue QUALIFY issue_rank <= 3"""


def issue_commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a message class, one-sentence commentary and a three-step playbook to each issue."""
    commentary_df = commentary.add_commentary(
        issues.detect_issues(_load_row_changes(spark, data_dir))
    )
    return commentary_df.selectExpr(
        "row_id", "metric", "asin", "message_class", "playbook", *_COMMENTARY_COLUMNS
    )


def row_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each product row's highest-impact issue, or report it as stable if it has none."""
    commentary_df = commentary.add_commentary(
        issues.add_leading_issue(_load_row_changes(spark, data_dir))
    )
    issue_columns = ("priority_rank", "metric AS top_metric", "impact_score")
    return commentary_df.selectExpr(
        "row_id", "asin", *issue_columns, *_COMMENTARY_COLUMNS
    )


def enhanced_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate notes on each product row's revenue trend and performance relative to its peers."""
    products_df = inputs.read_product_weeks(spark, data_dir)
    changes_df = add_row_changes(products_df, [REVENUE])
    notes_df = commentary.add_standing_notes(
        benchmarks.add_standing(changes_df, [REVENUE], peers=products_df)
    )
    return notes_df.selectExpr("row_id", "asin", "note_codes", "insight_text")
