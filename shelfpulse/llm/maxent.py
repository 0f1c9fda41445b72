"""NumPy implementation of a hashed maximum-entropy model with a class-factored softmax.

Each token maps to a unique *slot*. The model predicts the next slot from the preceding ones with a
hierarchical softmax: first its class, then its subclass, and so on down to a leaf. Classes have
roughly equal probability mass, so frequent tokens have short paths, and a larger vocabulary gets
more levels. Each feature is hashed to one short row of weights for each step of the path.

Random access into a large weight table dominates the runtime. Each coarse class reached by the
first steps therefore has its own section of the table for the remaining steps, which are processed
class by class so that the section stays in the CPU cache.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np

from shelfpulse.llm.blocks import mixed, numbered, lengths_to_offsets

_MULTIPLIER = np.uint32(0x9E3779B1)
_TOKENS_PER_BATCH = 2048
_COARSE_STEPS = 2
# A row visited n times in a minibatch is updated by its summed gradient / (n + _DAMPING), which
# keeps frequent rows from overshooting and rare rows from overfitting a single example.
_DAMPING = 16
# Clip logits to avoid overflow and underflow in exp(). Empty classes get the lower bound.
_LOGIT_BOUNDS = (-60, 30)


@dataclass(frozen=True)
class Shape:
    """Model dimensions: a branching factor of ``classes``, and ``2 ** bits`` rows per feature.

    Each entry of ``features`` lists its lookback distances. The defaults are a bigram, a trigram,
    and bigrams that skip one and two tokens. ``group_features`` use the groups of preceding tokens,
    which are informative even after a rare token. The shape does not limit the vocabulary size.
    """

    classes: int = 8
    bits: int = 17
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    group_features: tuple[tuple[int, ...], ...] = ((1,),)

    def __post_init__(self):
        if self.classes < 2 or self.classes % 2:
            raise ValueError("classes must be positive and even")
        distances = chain(*self.features, *self.group_features)
        if min(distances, default=0) < 1 or not 1 <= self.bits <= 24:
            raise ValueError("features must look back, and bits lie between 1 and 24")

    @classmethod
    def for_corpus(cls, token_count: int, max_bits: int = 20) -> "Shape":
        """Scale the tables with the square root of the corpus size, starting from the default.

        Learner partitions are sized to the tables, so both their size and their number can grow.
        ``max_bits`` caps memory use: one copy of the weights takes ``160 << bits`` bytes.
        """
        return cls(
            bits=min(max(round(math.log2(token_count + 1) / 2) + 5, cls.bits), max_bits)
        )

    @property
    def weight_count(self) -> int:
        return (
            len(self.features) + len(self.group_features) << self.bits
        ) * self.classes


@dataclass(frozen=True)
class Slots:
    """All slots in order, run-length encoded: runs of ``sizes`` slots share a mass and group."""

    sizes: np.ndarray
    masses: np.ndarray
    groups: np.ndarray

    def runs_of(self, slots: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.cumsum(self.sizes), slots, "right")

    def paths(
        self, slots: np.ndarray, classes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the tree path of each of the sorted ``slots``, and each node's key and log priors.

        A step is encoded as ``node index * classes + chosen class``. Paths are padded with -1.
        """
        knots = lengths_to_offsets(self.sizes)
        cuts = np.arange(classes + 1)[:, None]
        cdf = np.append(0, np.cumsum(self.sizes * self.masses))
        low = knots[:1]
        high = knots[-1:]
        pending = np.arange(len(slots))
        levels, keys, priors = [], [], []
        while len(pending):
            cdf_low = np.interp(low, knots, cdf)
            cdf_high = np.interp(high, knots, cdf)
            quantiles = np.rint(
                np.interp(cdf_low + (cdf_high - cdf_low) * cuts / classes, cdf, knots)
            )
            # Give each class at least one slot while any remain, even if one slot dominates the mass.
            shifted = (quantiles.astype(np.int64) - cuts).clip(
                low, np.maximum(high - classes, low)
            )
            for lower, upper in zip(shifted, shifted[1:], strict=False):
                np.maximum(lower, upper, out=upper)
            bounds = np.minimum(shifted + cuts, high)
            starts = bounds[:-1].ravel("F")
            stops = bounds[1:].ravel("F")
            branches = np.searchsorted(starts, slots[pending], "right") - 1
            levels.append(np.full(len(slots), -1, np.int32))
            levels[-1][pending] = branches + classes * sum(map(len, keys))
            keys.append(mixed(mixed(low.astype(np.uint64)) + high.astype(np.uint64)))
            masses = np.diff(np.interp(bounds, knots, cdf), axis=0) / (
                cdf_high - cdf_low
            )
            priors.append(np.log(np.float32(masses).clip(math.exp(_LOGIT_BOUNDS[0]))))
            is_internal = stops[branches] - starts[branches] > 1
            pending = pending[is_internal]
            internal = branches[is_internal]
            internal = internal[np.diff(internal, prepend=-1) > 0]
            low, high = starts[internal], stops[internal]
        return (
            np.column_stack(levels),
            np.uint32(np.hstack(keys)),
            np.hstack(priors).T.copy(),
        )


@dataclass(frozen=True)
class MaxEnt:
    """Maximum-entropy language model. With zero weights it predicts the ``slots`` prior masses."""

    shape: Shape
    slots: Slots
    weights: np.ndarray

    def log10_probabilities(self, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each slot's log10 probability given its context. Texts start at ``offsets``."""
        log_probs = np.zeros(len(slots))
        for tokens, _, targets, exp_logits, totals in self._predictions(slots, offsets):
            np.add.at(
                log_probs,
                tokens,
                np.log10(exp_logits.take(targets) / totals).astype(float),
            )
        return log_probs

    def learn(
        self, slots: np.ndarray, offsets: np.ndarray, learning_rate: float
    ) -> np.ndarray:
        """Run one epoch of minibatch gradient descent on log loss, updating ``weights`` in place.

        Returns the visit count of each row.
        """
        # View pairs of weights as complex numbers to halve the number of scatter-adds.
        tables = self._tables().view(np.complex64)
        visits = np.zeros(tables.shape[:2], np.int32)
        for _, rows, targets, exp_logits, totals in self._predictions(slots, offsets):
            exp_logits.ravel()[targets] -= totals
            gradient_pairs = exp_logits.view(np.complex64).T.copy()
            rates = -learning_rate / totals
            for table, counts, row_ids in zip(tables, visits, rows, strict=True):
                baseline = counts.take(row_ids) - _DAMPING
                np.add.at(counts, row_ids, np.int32(1))
                step_sizes = np.complex64(
                    rates / np.float32(counts.take(row_ids) - baseline)
                )
                for column, gradients in zip(table.T, gradient_pairs, strict=True):
                    np.add.at(column, row_ids, gradients * step_sizes)
        return visits.ravel()

    def _tables(self) -> np.ndarray:
        return self.weights.reshape(-1, 1 << self.shape.bits, self.shape.classes)

    def _predictions(self, slots: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield, per minibatch, each step's token, rows, target index, exp(logits) and their sum."""
        shape = self.shape
        codes, distinct = _factorize_sorted(slots)
        paths, keys, priors = self.slots.paths(distinct, shape.classes)
        groups = self.slots.groups[self.slots.runs_of(distinct)]
        inputs = ((distinct, shape.features), (groups, shape.group_features))
        contexts = np.column_stack(
            [c for s, f in inputs for c in _hash_contexts(s, codes, offsets, f)]
        )

        def predict_batch(
            tokens: np.ndarray, subpaths: np.ndarray, section: int, section_count: int
        ) -> tuple:
            steps = subpaths.take(codes.take(tokens), axis=0)
            positions = np.flatnonzero(steps >= 0)
            token_indices = positions // steps.shape[1]
            branches = np.intp(steps.take(positions))
            nodes = branches // shape.classes
            node_keys = keys.take(nodes)
            scores = priors.take(nodes, axis=0)
            first_row = (section << shape.bits) // section_count
            rows = []
            for table, context in zip(
                self._tables(), contexts.take(tokens, 0).T, strict=True
            ):
                hashed = (
                    context.take(token_indices) ^ node_keys
                ) * _MULTIPLIER >> 32 - shape.bits
                rows.append(np.intp(hashed // section_count + first_row))
                scores += table.take(rows[-1], axis=0)
            np.exp(scores.clip(*_LOGIT_BOUNDS, out=scores), out=scores)
            targets = branches + (np.arange(len(positions)) - nodes) * shape.classes
            totals = scores @ np.ones(shape.classes, np.float32)
            return tokens.take(token_indices), rows, targets, scores, totals

        coarse, fine = map(np.ascontiguousarray, np.hsplit(paths, [_COARSE_STEPS]))
        for tokens in _minibatches(np.arange(len(slots))):
            yield predict_batch(tokens, coarse, 0, 1)
        if fine.size:
            strides = shape.classes ** np.arange(_COARSE_STEPS)[::-1]
            sections = np.where(fine[:, 0] >= 0, coarse % shape.classes @ strides, -1)
            for section, section_tokens in _group_by_section(sections, codes):
                for tokens in _minibatches(section_tokens):
                    yield predict_batch(
                        tokens, fine, section, shape.classes**_COARSE_STEPS
                    )


def _minibatches(tokens: np.ndarray) -> list[np.ndarray]:
    return np.array_split(tokens, -(-len(tokens) // _TOKENS_PER_BATCH))


def _group_by_section(
    sections: np.ndarray, codes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each section except -1 with its token indices, in their original order."""
    # Downcast so that NumPy can use radix sort.
    sort_keys = (
        (sections + 1).astype(np.min_scalar_type(sections.max() + 1)).take(codes)
    )
    runs = np.split(
        np.argsort(sort_keys, kind="stable"), np.cumsum(np.bincount(sort_keys))
    )
    return ((section, tokens) for section, tokens in enumerate(runs[1:]) if len(tokens))


def _factorize_sorted(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize ``slots`` into codes and sorted distinct values, without sorting the full input."""
    codes, uniques = numbered(slots)
    distinct, inverse = np.unique(uniques.to_numpy(), return_inverse=True)
    return inverse.take(codes), distinct


def _hash_contexts(
    symbols: np.ndarray, codes: np.ndarray, offsets: np.ndarray, features: tuple
) -> Iterator[np.ndarray]:
    """For each feature, yield a hash of the context symbols preceding each token."""
    lagged = [np.uint32(mixed(symbols.astype(np.uint64) + 1)).take(codes)]
    for _ in range(max(chain(*features), default=0)):
        lagged.append(np.roll(lagged[-1], 1))
        lagged[-1][offsets[:-1]] = 0
    for first_lag, *other_lags in features:
        context = lagged[first_lag]
        for lag in other_lags:
            context = context * _MULTIPLIER + lagged[lag]
        yield context
