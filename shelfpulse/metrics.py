"""Definitions of the metrics used in the weekly review."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfpulse.frames import has_column

WEEK_COLUMNS = ("week_year", "week_number")

# A metric is treated as a rate if its name contains one of these keywords.
RATE_KEYWORDS = ("ppm", "pct", "rate", "margin", "conversion", "soroos")


@dataclass(frozen=True)
class Metric:
    """A metric definition: ``name`` is used in reports and ``column`` in tables.

    ``short_name`` is the prefix for its change columns. ``delivered_change`` is the metric name
    under which an export may provide a precomputed week-over-week change.
    """

    name: str
    short_name: str | None = None
    delivered_change: str | None = None

    def __post_init__(self) -> None:
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(
                f"a metric's name must be usable as a column name: {self.name!r}"
            )

    @property
    def column(self) -> str:
        return self.name.lower()

    @property
    def previous(self) -> str:
        """Name of the baseline column for the week-over-week change."""
        return f"previous_{self.column}"

    @property
    def is_rate(self) -> bool:
        return any(keyword in self.column for keyword in RATE_KEYWORDS)

    @property
    def is_additive(self) -> bool:
        """Whether the metric can be summed; rates and prices are averaged instead."""
        return not self.is_rate and "price" not in self.column

    def change(self, period: str = "wow") -> str:
        """Return the change column name for a period: ``wow``, ``mom``, ``qoq`` or ``yoy``."""
        return f"{self.short_name or self.column}_{period}"


REVENUE = Metric("Ordered_Revenue", "revenue", "Revenue_WoW")
UNITS = Metric("Ordered_Units", "units", "Units_WoW")
VIEWS = Metric("Glance_Views", "glance_views", "GlanceViews_WoW")
NET_MARGIN = Metric("Net_PPM", "net_ppm", "NetPPM_WoW")
PRICE = Metric("Average_Selling_Price", "asp", "ASP_WoW")
MARGIN = Metric("PPM")
CONTRIBUTION_MARGIN = Metric("Contribution_Margin")
FILL_RATE = Metric("Fill_Rate_Sourceable")
CONFIRMATION_RATE = Metric("Vendor_Confirmation_Rate")
OUT_OF_STOCK = Metric("SoROOS_Pct")

# Metrics compared week over week; their order breaks ties between issues.
CRITICAL_METRICS = (REVENUE, UNITS, VIEWS, NET_MARGIN, PRICE)
# Metrics used to benchmark products against their peers.
BENCHMARK_METRICS = (REVENUE, UNITS, NET_MARGIN, VIEWS)
# Metrics read from exports for a review, and metrics persisted to the history table.
REVIEW_METRICS = (
    *CRITICAL_METRICS,
    MARGIN,
    CONTRIBUTION_MARGIN,
    FILL_RATE,
    CONFIRMATION_RATE,
    OUT_OF_STOCK,
)
ARCHIVED_METRICS = (
    *CRITICAL_METRICS,
    MARGIN,
    CONTRIBUTION_MARGIN,
    FILL_RATE,
    OUT_OF_STOCK,
)


def extend_review_metrics(names: Iterable[str]) -> tuple[Metric, ...]:
    """Return the review metrics, followed by any additional ``names`` to include in reports."""
    by_column = {metric.column: metric for metric in REVIEW_METRICS}
    for name in names:
        by_column.setdefault(name.lower(), Metric(name))
    return tuple(by_column.values())


def get_available_metrics(df: DataFrame, metrics: Iterable[Metric]) -> list[Metric]:
    """Return the ``metrics`` that have a column in ``df``; operators skip the rest."""
    return [metric for metric in metrics if has_column(df, metric.column)]
