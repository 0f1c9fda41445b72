"""Red/amber/green (RAG) status and revenue trend classification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfpulse.frames import aggregate, with_columns, has_column, stack
from shelfpulse.functions.arithmetic import RATIO_DIGITS, round_half_up
from shelfpulse.functions.sql import case_when, double, text
from shelfpulse.metrics import REVENUE, WEEK_COLUMNS
from shelfpulse.rules import DEFAULT_RULES, Rules, Threshold

STATUSES = ("RED", "AMBER", "GREEN")
UNRATED = "N/A"
STATUS_COUNT_COLUMNS = {f"{status.lower()}_count": status for status in STATUSES} | {
    "na_count": UNRATED
}
IMPROVING = "↑ Improving"
STABLE = "→ Stable"
DECLINING = "↓ Declining"
# Revenue changes up to and including this magnitude are classified as stable.
TREND_THRESHOLD = 0.05


def rag_status_expr(value: str, threshold: Threshold | None) -> str:
    """Build a RAG status expression that yields N/A for a null value or a missing threshold."""
    if threshold is None:
        return text(UNRATED)
    breach_op = "<" if threshold.higher_is_better else ">"
    return case_when(
        (f"{value} IS NULL", text(UNRATED)),
        (f"{value} {breach_op} {double(threshold.red)}", "'RED'"),
        (f"{value} {breach_op} {double(threshold.amber)}", "'AMBER'"),
        otherwise="'GREEN'",
    )


def column_status_expr(column: str, rules: Rules) -> str:
    """Build a RAG status expression using the threshold configured for ``column``.

    Week-over-week changes are rounded first, so a drop from 1.0 to 0.9 is exactly 10%.
    """
    value = round_half_up(column, RATIO_DIGITS) if column.endswith("_wow") else column
    return rag_status_expr(value, rules.thresholds.get(column))


def get_rated_columns(df: DataFrame, rules: Rules) -> list[str]:
    return [column for column in rules.thresholds if has_column(df, column)]


def add_statuses(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``<column>_rag`` for every column with a configured threshold."""
    status_exprs = {
        f"{c}_rag": column_status_expr(c, rules) for c in get_rated_columns(df, rules)
    }
    return with_columns(df, **status_exprs)


def count_statuses(
    df: DataFrame, rules: Rules = DEFAULT_RULES, by: Sequence[str] = WEEK_COLUMNS
) -> DataFrame:
    """Count rows by status for each group and rated column, including zero counts."""
    columns = get_rated_columns(df, rules)
    return unpivot_status_counts(
        aggregate(df, by, **build_status_aggregates(columns, rules)), columns, by
    )


def build_status_aggregates(
    columns: Sequence[str], rules: Rules, among: str = "true"
) -> dict[str, str]:
    """Build ``<column>_<status>_count`` aggregates over rows matching the ``among`` predicate."""
    return {
        f"{c}_{count_column}": f"count_if({among} AND {column_status_expr(c, rules)} = {text(status)})"
        for c in columns
        for count_column, status in STATUS_COUNT_COLUMNS.items()
    }


def unpivot_status_counts(
    counts_df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Unpivot the ``build_status_aggregates`` counts to one row per group and column."""
    row_exprs = (
        {"measure": text(c)} | {name: f"{c}_{name}" for name in STATUS_COUNT_COLUMNS}
        for c in columns
    )
    return with_columns(
        stack(counts_df, by, row_exprs),
        rated_count="red_count + amber_count + green_count",
    )


def add_trend(df: DataFrame, threshold: float = TREND_THRESHOLD) -> DataFrame:
    """Add a ``trend`` column based on the week-over-week revenue change."""
    change = round_half_up(REVENUE.change(), RATIO_DIGITS)
    trend = case_when(
        (f"{change} IS NULL", text(UNRATED)),
        (f"{change} > {double(threshold)}", text(IMPROVING)),
        (f"{change} < {double(-threshold)}", text(DECLINING)),
        otherwise=text(STABLE),
    )
    return with_columns(df, trend=trend)
