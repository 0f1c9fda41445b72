"""Per-product price elasticity and revenue baseline models, fitted with Spark aggregates."""

from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.frames import aggregate, with_columns, project
from shelfpulse.functions.arithmetic import snap_to_zero, exact_percentile
from shelfpulse.functions.sql import double, let
from shelfpulse.operators.calendars import add_week_start
from shelfpulse.operators.series import window
from shelfpulse.workspace import checkpoint, stage


def fit_price_elasticity(weekly: DataFrame, min_observations: int = 8) -> DataFrame:
    """Fit ``ln(units) = intercept + elasticity * ln(price)`` by least squares for each product."""
    log_observations = project(
        weekly.filter("ordered_units > 0 AND average_selling_price > 0"),
        "asin",
        x="ln(average_selling_price)",
        y="ln(ordered_units)",
    )
    regression_stats = aggregate(
        log_observations,
        ["asin"],
        observations="count(*)",
        price_varies="min(x) < max(x)",
        mean_x="avg(x)",
        mean_y="avg(y)",
        slope="if(min(y) < max(y), regr_slope(y, x), 0D)",
        explained="if(min(y) < max(y), regr_r2(y, x), NULL)",
    )
    return project(
        regression_stats.filter(
            f"observations >= {min_observations:d} AND price_varies"
        ),
        "asin",
        "observations",
        intercept=snap_to_zero("mean_y - slope * mean_x"),
        elasticity=snap_to_zero("slope"),
        r_squared=snap_to_zero("explained"),
    )


class Baseline(NamedTuple):
    """Predict log revenue as a weighted average of its rolling median and its latest value.

    ``weeks`` is the window size and ``pull`` is the weight of the latest value. The median is
    robust to the spikes and zero-revenue weeks that make the previous week a poor baseline.
    """

    weeks: int
    pull: float

    @property
    def log_revenue(self) -> str:
        median = f"median_{self.weeks}"
        return f"({median} + {double(self.pull)} * (log1p(naive_revenue) - {median}))"


class Forecast(NamedTuple):
    """Holdout predictions, with mean absolute log errors for the model and a naive lag-1 forecast."""

    predictions: DataFrame
    model: Baseline
    error: float | None
    naive_error: float | None


CANDIDATE_BASELINES = tuple(
    Baseline(*params) for params in product((9, 5, 15), (0.0, 0.25, 0.5, 0.9))
)


def forecast_revenue(weekly: DataFrame, held_out_weeks: int = 4) -> Forecast:
    """Select the best baseline on the training weeks and forecast the holdout one step ahead."""
    valid = add_week_start(weekly).filter(
        "week_start IS NOT NULL AND ordered_revenue >= 0"
    )
    observations = stage(
        aggregate(
            valid,
            ("asin", "week_start"),
            actual_revenue="max_by(ordered_revenue, row_id)",
        )
    )
    weeks = (
        observations.selectExpr("week_start").distinct().orderBy(F.desc("week_start"))
    )
    last_weeks = weeks.take(held_out_weeks)
    is_held_out = (
        f"week_start >= DATE'{last_weeks[-1].week_start}'" if last_weeks else "true"
    )
    features = _add_lag_features(observations)
    model = _select_best_baseline(features.filter(f"NOT ({is_held_out})"))
    predictions = checkpoint(
        project(
            features.filter(is_held_out),
            *observations.columns,
            "naive_revenue",
            predicted_revenue=f"greatest(expm1({model.log_revenue}), 0D)",
        )
    )
    errors = aggregate(
        predictions,
        [],
        error=_mean_absolute_log_error_expr("log1p(predicted_revenue)"),
        naive_error=_mean_absolute_log_error_expr("log1p(naive_revenue)"),
    )
    return Forecast(predictions, model, *errors.first())


def _add_lag_features(observations: DataFrame) -> DataFrame:
    """Add lagged revenue and rolling medians of log revenue, dropping each product's first row.

    There is one observation per product and week, so the calendar bounds window partition size.
    """
    window_sizes = sorted({candidate.weeks for candidate in CANDIDATE_BASELINES})
    window_spec = window(["asin"], ["week_start"])
    lagged = project(
        observations,
        "*",
        naive_revenue=f"lag(actual_revenue) OVER ({window_spec})",
        recent=(
            f"reverse(collect_list(log1p(actual_revenue)) "
            f"OVER ({window_spec} ROWS BETWEEN {window_sizes[-1]} PRECEDING AND 1 PRECEDING))"
        ),
    )
    medians = {
        f"median_{n}": let(
            exact_percentile("_logs", 50), _logs=f"sort_array(slice(recent, 1, {n}))"
        )
        for n in window_sizes
    }
    return with_columns(lagged.filter("naive_revenue IS NOT NULL"), **medians)


def _select_best_baseline(training: DataFrame) -> Baseline:
    error_exprs = {
        f"error_{i}": _mean_absolute_log_error_expr(model.log_revenue)
        for i, model in enumerate(CANDIDATE_BASELINES)
    }
    errors = list(aggregate(training, [], **error_exprs).first())
    return CANDIDATE_BASELINES[0 if None in errors else errors.index(min(errors))]


def _mean_absolute_log_error_expr(log_revenue: str) -> str:
    return f"avg(abs({log_revenue} - log1p(actual_revenue)))"
