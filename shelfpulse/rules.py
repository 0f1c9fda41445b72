"""Business rules: status thresholds and impact weights.

Rules are validated on construction, so an invalid setting fails the job before it reads data.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Any

from shelfpulse.metrics import Metric


class InvalidRuleError(ValueError):
    """Raised when a threshold, weight or other rule setting is invalid."""


def _is_finite_number(value: object) -> bool:
    return (
        isinstance(value, int | float)
        and not isinstance(value, bool)
        and math.isfinite(value)
    )


@dataclass(frozen=True)
class Threshold:
    """Status limits: RED if strictly worse than ``red``, AMBER if than ``amber``, else GREEN."""

    red: float
    amber: float
    higher_is_better: bool = True

    def __post_init__(self) -> None:
        if not (_is_finite_number(self.red) and _is_finite_number(self.amber)):
            raise InvalidRuleError(
                f"a threshold needs both a red and an amber limit: {self}"
            )
        limits_inverted = (
            self.red > self.amber if self.higher_is_better else self.red < self.amber
        )
        if limits_inverted:
            raise InvalidRuleError(f"the red limit must be the worse one: {self}")


# Status thresholds by column. Margins, rates and changes are expressed as fractions.
DEFAULT_THRESHOLDS = {
    "net_ppm": Threshold(red=0.05, amber=0.15),
    "ppm": Threshold(red=0.0, amber=0.10),
    "contribution_margin": Threshold(red=-0.10, amber=0.05),
    "fill_rate_sourceable": Threshold(red=0.70, amber=0.90),
    "vendor_confirmation_rate": Threshold(red=0.70, amber=0.90),
    "soroos_pct": Threshold(red=0.20, amber=0.10, higher_is_better=False),
    "revenue_wow": Threshold(red=-0.20, amber=-0.10),
    "units_wow": Threshold(red=-0.20, amber=-0.10),
    "glance_views_wow": Threshold(red=-0.25, amber=-0.10),
    "wow_change": Threshold(red=-0.15, amber=-0.05),
}

# Impact weight of a one percent change, by column. Unlisted metrics default to 1.
DEFAULT_WEIGHTS = {
    "ordered_revenue": 10,
    "ordered_units": 8,
    "net_ppm": 7,
    "conversion_rate": 7,
    "average_selling_price": 6,
    "fill_rate_sourceable": 5,
    "soroos_pct": 5,
    "glance_views": 4,
    "sessions": 3,
}


@dataclass(frozen=True)
class Rules:
    """Configuration for status classification, issue ranking and anomaly detection."""

    thresholds: Mapping[str, Threshold] = field(
        default_factory=lambda: DEFAULT_THRESHOLDS
    )
    weights: Mapping[str, float] = field(default_factory=lambda: DEFAULT_WEIGHTS)
    min_impact: float = 10.0
    top_issues: int = 3
    z_limit: float = 3.0

    def __post_init__(self) -> None:
        for name in ("thresholds", "weights"):
            by_column = {
                key.lower(): value for key, value in getattr(self, name).items()
            }
            object.__setattr__(self, name, MappingProxyType(by_column))
        numeric_settings = {
            f"the weight of {column}": weight for column, weight in self.weights.items()
        }
        numeric_settings |= {"min_impact": self.min_impact, "z_limit": self.z_limit}
        for name, setting in numeric_settings.items():
            if not _is_finite_number(setting) or setting < 0:
                raise InvalidRuleError(
                    f"{name} must be a number that is not negative, got {setting!r}"
                )
        if not isinstance(self.top_issues, int) or self.top_issues < 1:
            raise InvalidRuleError(
                f"top_issues must be at least 1, got {self.top_issues!r}"
            )

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> "Rules":
        """Build rules from the defaults, overridden by parsed JSON settings (see the README)."""
        thresholds = {
            name.lower(): _parse_threshold(rule)
            for name, rule in settings.get("thresholds", {}).items()
        }
        weights = {
            name.lower(): entry.get("weight") if isinstance(entry, Mapping) else entry
            for name, entry in settings.get("weights", {}).items()
        }
        limits = {
            k: settings[k]
            for k in ("min_impact", "top_issues", "z_limit")
            if k in settings
        }
        return cls(DEFAULT_THRESHOLDS | thresholds, DEFAULT_WEIGHTS | weights, **limits)

    def weight(self, metric: Metric) -> float:
        return self.weights.get(metric.column, 1)

    def describe(self) -> str:
        """Return a one-line summary of the rules for run logs."""
        limits = ", ".join(
            f"{column} (red {rule.red:g}, amber {rule.amber:g})"
            for column, rule in self.thresholds.items()
        )
        weights = ", ".join(
            f"{column} {weight:g}" for column, weight in self.weights.items()
        )
        return f"thresholds: {limits}; weights: {weights}; issues score above {self.min_impact:g}"


def _parse_threshold(rule: Mapping[str, Any]) -> Threshold:
    direction = rule.get("direction", "higher_is_better")
    if direction not in ("higher_is_better", "lower_is_better"):
        raise InvalidRuleError(f"unknown direction {direction!r}")
    return Threshold(
        rule.get("red"), rule.get("amber"), direction == "higher_is_better"
    )


DEFAULT_RULES = Rules()
