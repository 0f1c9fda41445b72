import pytest

from shelfpulse.metrics import REVENUE, Metric
from shelfpulse.operators.status import column_status_expr
from shelfpulse.rules import DEFAULT_RULES, InvalidRuleError, Rules, Threshold
from tests.support import evaluate_expression


@pytest.mark.parametrize(
    "settings",
    [
        {"thresholds": {"Net_PPM": {"red": 0.05}}},
        {"thresholds": {"Net_PPM": {"red": 0.2, "amber": 0.1}}},
        {
            "thresholds": {
                "Net_PPM": {"red": 0.1, "amber": 0.2, "direction": "lower_is_better"}
            }
        },
        {
            "thresholds": {
                "Net_PPM": {"red": 0.1, "amber": 0.2, "direction": "sideways"}
            }
        },
        {"weights": {"Ordered_Revenue": -1}},
        {"weights": {"Ordered_Revenue": "ten"}},
        {"top_issues": 0},
    ],
)
def test_rejects_invalid_rules(settings):
    with pytest.raises(InvalidRuleError):
        Rules.from_settings(settings)


def test_settings_override_only_specified_defaults():
    rules = Rules.from_settings(
        {
            "thresholds": {"PPM": {"red": 1, "amber": 2}},
            "weights": {"Sessions": {"weight": 9}},
        }
    )
    assert rules.thresholds["ppm"] == Threshold(1, 2)
    assert rules.thresholds["net_ppm"] == DEFAULT_RULES.thresholds["net_ppm"]
    assert [
        rules.weight(m) for m in (Metric("Sessions"), REVENUE, Metric("Other"))
    ] == [9, 10, 1]


@pytest.mark.parametrize(
    ("column", "statuses"),
    [
        (
            "net_ppm",
            {0.03: "RED", 0.05: "AMBER", 0.10: "AMBER", 0.15: "GREEN", None: "N/A"},
        ),
        ("soroos_pct", {0.25: "RED", 0.20: "AMBER", 0.10: "GREEN"}),
        (
            "revenue_wow",
            {(0.27 - 0.3) / 0.3: "GREEN", (0.99 - 1.1) / 1.1: "GREEN", -0.2: "AMBER"},
        ),
        ("sessions", {-5.0: "N/A"}),
    ],
)
def test_thresholds_use_strict_comparisons(spark, column, statuses):
    status_expr = f"transform(array(x), {column} -> {column_status_expr(column, DEFAULT_RULES)})[0]"
    assert evaluate_expression(spark, status_expr, statuses, "double") == list(
        statuses.values()
    )
