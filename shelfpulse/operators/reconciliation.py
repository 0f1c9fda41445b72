"""Reconcile each export's totals row with the amounts published in the review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfpulse.frames import aggregate, with_columns, project, stack
from shelfpulse.functions.arithmetic import MONEY_DIGITS, round_half_up
from shelfpulse.functions.sql import case_when, comma_join, text
from shelfpulse.metrics import REVENUE, UNITS, VIEWS, Metric
from shelfpulse.operators.catalog import get_listed_products, match_products
from shelfpulse.operators.exports import list_metrics_by_week, unpivot_weeks
from shelfpulse.sizing import join_lookup
from shelfpulse.workspace import stage

RECONCILED_METRICS = (REVENUE, UNITS, VIEWS)
# Possible outcomes for a row's amounts, in order of precedence.
ROW_OUTCOMES = ("unlisted", "repeated", "superseded", "published")

_EXPORT_WEEK_KEY = ("file_path", "week_start")
_PRODUCT_WEEK_KEY = ("asin", "week_start")


def reconcile_exports(
    exports_with_layout: DataFrame,
    watch_lists: DataFrame,
    metrics: Sequence[Metric] = RECONCILED_METRICS,
) -> DataFrame:
    """Return one reconciliation row per export, week and metric that has a source column.

    ``stated_total`` is the value in the export's last totals row, ``delivered`` is the sum of its
    product rows, and ``totals_gap`` is their difference. The ``ROW_OUTCOMES`` sum to ``delivered``:

    - ``unlisted``: the product is not on any watch list. Empty watch lists exclude nothing.
    - ``repeated``: the product is duplicated later in the same export.
    - ``superseded``: a newer export contains the same product and week.
    - ``published``: the row appears in the review.

    ``exports_with_layout`` should already be staged.
    """
    export_rows = stage(_aggregate_export_rows(exports_with_layout, metrics))
    agg_exprs = {}
    for metric in metrics:
        total = f"all_{metric.column}"
        last_value = f"last.{metric.column}"
        agg_exprs |= {
            f"{metric.column}_stated_total": f"max(if(fate = 'totals', {last_value}, NULL))",
            f"{metric.column}_delivered": f"sum(if(fate = 'totals', 0, {total}))",
            f"{metric.column}_unlisted": f"sum(if(fate = 'unlisted', {total}, 0))",
            f"{metric.column}_repeated": (
                f"sum(if(fate IN ('totals', 'unlisted'), 0, {total} - coalesce({last_value}, 0)))"
            ),
            f"{metric.column}_superseded": f"sum(if(fate = 'superseded', {last_value}, 0))",
            f"{metric.column}_published": f"sum(if(fate = 'published', {last_value}, 0))",
        }
    amount_columns = ("stated_total", "delivered", *ROW_OUTCOMES)
    metric_totals = stack(
        aggregate(
            _add_outcome(export_rows, watch_lists), _EXPORT_WEEK_KEY, **agg_exprs
        ),
        _EXPORT_WEEK_KEY,
        (
            {"metric": text(m.name)} | {c: f"{m.column}_{c}" for c in amount_columns}
            for m in metrics
        ),
    )
    joined_df = list_metrics_by_week(exports_with_layout, metrics).join(
        metric_totals, [*_EXPORT_WEEK_KEY, "metric"], "left"
    )
    amount_exprs = {
        "stated_total": "stated_total",
        "delivered": "coalesce(delivered, 0D)",
        "totals_gap": "stated_total - coalesce(delivered, 0D)",
        **{outcome: f"coalesce({outcome}, 0D)" for outcome in ROW_OUTCOMES},
    }
    rounded_exprs = {
        name: round_half_up(expr, MONEY_DIGITS) for name, expr in amount_exprs.items()
    }
    return project(joined_df, *_EXPORT_WEEK_KEY, "metric", **rounded_exprs)


def _aggregate_export_rows(
    exports_with_layout: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    """Compute metric sums and the ``last`` row per export, week and ASIN (null for totals rows).

    Aggregating here combines duplicates map-side, before the first shuffle.
    """
    columns = [metric.column for metric in metrics]
    return aggregate(
        unpivot_weeks(exports_with_layout, metrics, with_totals=True),
        (*_EXPORT_WEEK_KEY, "modified_at", "asin"),
        last=f"max_by(struct({comma_join(columns)}), row_no)",
        **{f"all_{column}": f"sum({column})" for column in columns},
    )


def _add_outcome(export_rows: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Add a ``fate`` column with the outcome of the last row per export, week and ASIN."""
    latest_file = "max(struct(modified_at, file_path)).file_path"
    latest_exports = aggregate(
        export_rows.filter("asin IS NOT NULL"), _PRODUCT_WEEK_KEY, supplier=latest_file
    )
    if get_listed_products(watch_lists).isEmpty():
        latest_exports = with_columns(latest_exports, is_listed="true")
    else:
        latest_exports = match_products(latest_exports, watch_lists)
    outcome = case_when(
        ("asin IS NULL", "'totals'"),
        ("NOT is_listed", "'unlisted'"),
        ("supplier != file_path", "'superseded'"),
        otherwise="'published'",
    )
    return with_columns(
        join_lookup(export_rows, latest_exports, _PRODUCT_WEEK_KEY), fate=outcome
    )
