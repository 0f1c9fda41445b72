"""Quality rules learned as a decision list, by incremental reduced error pruning (Cohen, 1995).

Each rule is grown on two thirds of the examples, one threshold at a time, and pruned on the other
third. The examples it covers are then removed and the next rule is learned. The list is applied as
a single ``CASE`` expression, which can be read, reviewed and pasted into SQL.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shelfpulse.frames import with_columns, project
from shelfpulse.functions.sql import case_when, comma_join, double, text
from shelfpulse.llm.distributed import stage_with_metrics
from shelfpulse.llm.text_statistics import (
    COUNTS,
    RATIOS,
    labelled_statistics,
    with_statistics,
)

MEASURES = {"n_words": "double(n_words)"} | {
    name: f"{numerator} / greatest({denominator}, 1)"
    for name, (numerator, denominator) in RATIOS.items()
}
_MEASURE_NAMES = list(MEASURES)


class Threshold(NamedTuple):
    measure: str
    is_above: bool
    limit: float

    def holds(self, examples: np.ndarray) -> np.ndarray:
        return (
            examples[:, _MEASURE_NAMES.index(self.measure)] > self.limit
        ) == self.is_above

    def sql(self) -> str:
        return f"{MEASURES[self.measure]} {'>' if self.is_above else '<='} {double(self.limit)}"

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.is_above else '<='} {self.limit:.4g}"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered conjunctions of thresholds. The first match rejects a text; otherwise it is kept."""

    rules: tuple[Rule, ...]

    def sql(self) -> str:
        """Return SQL describing the first rule to match a row of statistics, or null if none do."""
        conditions = (
            " AND ".join(threshold.sql() for threshold in rule) for rule in self.rules
        )
        descriptions = (text(" and ".join(map(str, rule))) for rule in self.rules)
        return case_when(
            *zip(conditions, descriptions, strict=True), otherwise="string(NULL)"
        )


def apply_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``rejected_by`` and the ``kept`` flag.

    A text fails the base rules if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them are in repeated trigrams. It is kept if it passes the base rules
    and matches no learned rule. ``rejected_by`` describes the first matching learned rule.

    Each row, duplicates included, is evaluated independently on its untruncated text. Null and
    empty texts have no words. Other columns pass through, nulls included, unless they share an
    output column's name. Empty input gives empty output.
    """
    is_repetitive = f"100 * n_repeat_words > {max_repeat_percent} * n_words"
    evaluated = with_columns(
        with_statistics(docs),
        base_failed=f"n_words < {min_words} OR {is_repetitive}",
        rejected_by=rules.sql(),
    )
    return with_columns(evaluated, kept="NOT base_failed AND rejected_by IS NULL")


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that reject documents with a ``quality`` of 0 in ``labels``.

    At most ``max_examples`` labelled documents are sampled by hash and collected as feature rows.
    Learning stops when no rule reaches ``min_precision``. The list is empty unless there are both
    good and bad examples. Ties in gain are broken by the order of ``MEASURES``, then in favour of
    upper bounds, then by the lower threshold value.
    """
    sample_key = (
        f"pmod(xxhash64(doc_id, quality, {comma_join(COUNTS)}), {1 << 52}) / {1 << 52}"
    )
    features = project(
        labelled_statistics(docs, labels), "quality", draw=sample_key, **MEASURES
    )
    examples, metrics = stage_with_metrics(features, rows="count(*)")
    # Pre-filter so that each task does not send its own top ``max_examples`` rows.
    candidates = examples.filter(
        f"draw < {double(2 * max_examples / max(metrics['rows'], 1))}"
    )
    sample = candidates.orderBy("draw").limit(max_examples).toArrow()
    feature_matrix = np.column_stack([sample[name].to_numpy() for name in MEASURES])
    return fit_decision_list(
        feature_matrix, sample["quality"].to_numpy() == 0, min_precision
    )


def fit_decision_list(
    examples: np.ndarray, is_bad: np.ndarray, min_precision: float
) -> DecisionList:
    """Fit a decision list by sequential covering of the bad examples.

    Each of three folds is tried as the pruning set, so one poor split does not stop learning early.
    """
    rules = []
    while is_bad.any():
        folds = np.where(is_bad, is_bad.cumsum(), (~is_bad).cumsum()) % 3
        candidates = (
            _grow_and_prune_rule(examples, is_bad, folds == fold, min_precision)
            for fold in range(3)
        )
        rule = max(
            filter(None, candidates),
            key=partial(_smoothed_precision, examples, is_bad),
            default=None,
        )
        if rule is None:
            break
        # Deduplicate thresholds by measure and direction, keeping the last, which is the tightest.
        rules.append(
            tuple(
                {
                    (threshold.measure, threshold.is_above): threshold
                    for threshold in rule
                }.values()
            )
        )
        uncovered = ~_coverage_mask(rule, examples)
        examples, is_bad = examples[uncovered], is_bad[uncovered]
    return DecisionList(tuple(rules))


def _grow_and_prune_rule(
    examples: np.ndarray,
    is_bad: np.ndarray,
    prune_mask: np.ndarray,
    min_precision: float,
) -> Rule | None:
    """Grow a rule and return its most precise prefix, or None if it fails holdout validation."""
    if not (full_rule := _grow_rule(examples[~prune_mask], is_bad[~prune_mask])):
        return None
    prefixes = (full_rule[:size] for size in range(1, len(full_rule) + 1))
    rule = max(
        prefixes,
        key=partial(_smoothed_precision, examples[prune_mask], is_bad[prune_mask]),
    )
    covered = _coverage_mask(rule, examples)
    held_out_labels = is_bad[covered & prune_mask]
    is_precise = (
        len(held_out_labels)
        and min(held_out_labels.mean(), is_bad[covered].mean()) >= min_precision
    )
    return rule if is_precise else None


def _smoothed_precision(examples: np.ndarray, is_bad: np.ndarray, rule: Rule) -> float:
    """Return Laplace-smoothed precision, which favours higher coverage among error-free rules."""
    covered_labels = is_bad[_coverage_mask(rule, examples)]
    return (covered_labels.sum() + 1) / (len(covered_labels) + 2)


def _coverage_mask(rule: Rule, examples: np.ndarray) -> np.ndarray:
    return np.all([threshold.holds(examples) for threshold in rule], axis=0)


def _grow_rule(examples: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Greedily add the best threshold until only bad examples are covered or no gain remains."""
    rule = []
    while (
        is_bad.any()
        and not is_bad.all()
        and (best := _best_threshold(examples, is_bad))
    ):
        rule.append(best)
        covered = best.holds(examples)
        examples = examples[covered]
        is_bad = is_bad[covered]
    return tuple(rule)


def _best_threshold(examples: np.ndarray, is_bad: np.ndarray) -> Threshold | None:
    """Return the split with the highest FOIL gain among midpoints between adjacent values."""
    best, best_gain = None, 1e-9
    for name, column in zip(MEASURES, examples.T, strict=True):
        values, inverse = np.unique(column, return_inverse=True)
        if len(values) < 2:
            continue
        n_below, n_bad_below = (
            np.bincount(inverse, w).cumsum()[:-1] for w in (None, is_bad)
        )
        sides = {
            False: (n_below, n_bad_below),
            True: (len(is_bad) - n_below, is_bad.sum() - n_bad_below),
        }
        for is_above, (n_covered, n_bad) in sides.items():
            gains = n_bad * np.log(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
            if gains[split := gains.argmax()] > best_gain:
                best_gain = gains[split]
                best = Threshold(
                    name, is_above, float(values[split : split + 2].mean())
                )
    return best
