"""Regularised quadratic discriminant analysis (Friedman, 1989) on transformed text statistics.

Each class is modelled as a Gaussian. Fitting needs only per-class counts, sums and cross products,
which tasks aggregate over all labelled documents. Scoring is a single pass with no shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfpulse.llm.blocks import repartition_if_small, with_computed_columns
from shelfpulse.llm.distributed import tree_sum
from shelfpulse.llm.text_statistics import (
    COUNTS,
    RATIOS,
    count_statistics,
    labelled_statistics,
)

_FEATURE_COUNT = 1 + len(RATIOS)
# Variance floor, so that a feature that is constant in training cannot dominate the score.
_MIN_VARIANCE = 1e-3


def extract_features(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return variance-stabilised features: the log word count and the square root of each ratio."""
    sqrt_ratios = (
        np.sqrt(counts[a] / np.maximum(counts[b], 1)) for a, b in RATIOS.values()
    )
    return np.column_stack([np.log1p(counts["n_words"]), *sqrt_ratios])


@dataclass(frozen=True)
class Gaussian:
    """One class's density. ``whitening`` caches the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(cholesky.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log of the prior-weighted density, up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return self.log_weight - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier. If a class had no examples, ``can_judge`` is false and all scores tie."""

    bad: Gaussian
    good: Gaussian
    can_judge: bool

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.4, shrinkage: float = 0.03
) -> QualityModel:
    """Fit the classifier on all documents with a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards
    the diagonal of overall variances by ``shrinkage``. If a class has no examples, the features
    have no effect and every score is the smoothed fraction of good labels (0.5 with no labels).
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    shape = (2, 1 + _FEATURE_COUNT, 1 + _FEATURE_COUNT)

    def sum_cross_products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        products = np.zeros(shape)
        for batch in batches:
            features = extract_features(
                {name: batch[name].to_numpy() for name in COUNTS}
            )
            design_matrix = np.column_stack([np.ones(len(features)), features])
            for label in (0, 1):
                class_rows = design_matrix[batch["quality"].to_numpy() == label]
                products[label] += class_rows.T @ class_rows
        return products.ravel()

    examples = labelled_statistics(docs, labels)
    class_stats = tree_sum(examples, sum_cross_products, np.prod(shape)).reshape(shape)
    sizes = class_stats[:, 0, 0]
    total_stats = class_stats.sum(axis=0)
    priors = (sizes + 1) / (sizes.sum() + 2)
    moments = [
        _mean_and_covariance(stats if sizes.all() else total_stats)
        for stats in class_stats
    ]
    pooled = sum(
        prior * covariance
        for prior, (_, covariance) in zip(priors, moments, strict=True)
    )
    target = np.diag(
        np.maximum(_mean_and_covariance(total_stats)[1].diagonal(), _MIN_VARIANCE)
    )
    gaussians = []
    for prior, (mean, covariance) in zip(priors, moments, strict=True):
        blended = (1 - pooling) * covariance + pooling * pooled
        gaussians.append(
            Gaussian.of(mean, (1 - shrinkage) * blended + shrinkage * target, prior)
        )
    return QualityModel(*gaussians, can_judge=bool(sizes.all()))


def _mean_and_covariance(cross_products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    moments = cross_products / max(cross_products[0, 0], 1)
    mean = moments[0, 1:]
    return mean, moments[1:, 1:] - np.outer(mean, mean)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``: the probability, from 0 to 1, that a text is of good quality.

    The score depends only on the full, untruncated text, so identical texts score the same. Texts
    with no words, including null and empty ones, score 0. Other columns pass through, nulls
    included, unless they share the output column's name. Empty input gives empty output.
    """

    def score_block(block: pa.Array) -> dict:
        counts = count_statistics(block)
        return {
            "quality_score": model.probabilities(extract_features(counts))
            * (counts["n_words"] > 0)
        }

    return with_computed_columns(
        repartition_if_small(docs), score_block, {"quality_score": "double"}
    )
