"""Inner-product search over integer vectors within score windows, with angular pruning.

Every vector is stored with its norm and its angles to a few reference directions. By the triangle
inequality on the sphere, the angle between two vectors lies between the difference and the sum of
their angles to any reference. This bounds their cosine and, after scaling by their norms, their
score. Only pairs whose bounds overlap a window are scored, and there are no false negatives.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfpulse.llm import blocks

# Scores stay below this magnitude so that scores and window bounds fit in 64 bits.
SCORE_LIMIT = 1 << 62
STORED_FIELDS = "vector binary, norm double, angles binary"
_COMPONENT = np.dtype("<i4")
_ANGLE = np.dtype("<f4")
# Widen cosine bounds by a margin well above the rounding error in angles and norms.
_TOLERANCE = 1e-4
_TILE_ROWS = _ANCHORS_AT_ONCE = 256
_LLOYD_STEPS = 5


def as_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert numeric lists to a matrix of doubles, zero-padding short rows."""
    matrix = np.zeros((len(lists), width))
    has_value = np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]
    matrix[has_value] = lists.flatten().to_numpy()
    return matrix


def fit_reference_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit unit centroids to a sample using spherical k-means with farthest-point initialisation."""
    points = _l2_normalize(
        np.vstack([sample[sample.any(axis=1)], np.ones(sample.shape[1])])
    )
    references = points[:1]
    for _ in range(min(count, len(points)) - 1):
        farthest = (points @ references.T).max(axis=1).argmin()
        references = np.vstack([references, points[farthest]])
    for _ in range(_LLOYD_STEPS):
        sums = np.zeros_like(references)
        np.add.at(sums, (points @ references.T).argmax(axis=1), points)
        references = np.where(
            sums.any(axis=1, keepdims=True), _l2_normalize(sums), references
        )
    return references


def build_index_columns(
    vectors: np.ndarray, references: np.ndarray
) -> dict[str, pa.Array]:
    """Compute the ``STORED_FIELDS`` columns for a matrix of integer-valued vectors."""
    norms = np.linalg.norm(vectors, axis=1)
    angles = np.arccos((_l2_normalize(vectors) @ references.T).clip(-1, 1))
    return {
        "vector": _pack_matrix(vectors.astype(_COMPONENT)),
        "norm": pa.array(norms),
        "angles": _pack_matrix(angles.astype(_ANGLE)),
    }


class Vectors(NamedTuple):
    """A batch of indexed vectors, held as NumPy arrays."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Vectors":
        ids, labels, norms = (
            table[name].to_numpy() for name in ("vec_id", "label", "norm")
        )
        angles = _unpack_matrix(table["angles"], _ANGLE).astype(float)
        return cls(
            ids, labels, _unpack_matrix(table["vector"], _COMPONENT), norms, angles
        )

    def take(self, indices: np.ndarray | slice) -> "Vectors":
        return Vectors(*(values[indices] for values in self))


class Tile(NamedTuple):
    """Rows at a similar angle to one reference, with their min and max angle to every reference."""

    rows: Vectors
    reference: int
    least_angles: np.ndarray
    greatest_angles: np.ndarray

    def bounds(self, anchors: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's score bounds over the whole tile, using all references."""
        angles = anchors.angles
        min_angle = np.maximum(
            self.least_angles - angles, angles - self.greatest_angles
        ).max(axis=1)
        max_angles = np.minimum(
            angles + self.greatest_angles, 2 * np.pi - angles - self.least_angles
        )
        min_cos = np.cos(max_angles.min(axis=1).clip(0, np.pi)) - _TOLERANCE
        max_cos = np.cos(min_angle.clip(0, np.pi)) + _TOLERANCE
        scales = np.outer([self.rows.norms.min(), self.rows.norms.max()], anchors.norms)
        return np.floor((min_cos * scales).min(axis=0)), np.ceil(
            (max_cos * scales).max(axis=0)
        )

    def pair_bounds(self, anchors: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Return score bounds for each (anchor, row) pair, using only the tile's reference."""

        def decompose(vectors: Vectors) -> np.ndarray:
            angles = vectors.angles[:, self.reference]
            return (
                np.stack([np.cos(angles), np.sin(angles), np.ones(len(angles))])
                * vectors.norms
            )

        left = decompose(anchors).T
        right = decompose(self.rows)
        return np.floor(left * [1, -1, -_TOLERANCE] @ right), np.ceil(
            left * [1, 1, _TOLERANCE] @ right
        )


def iter_tiles(rows: Vectors) -> Iterator[Tile]:
    nearest = rows.angles.argmin(axis=1)
    for reference in np.unique(nearest):
        members = np.flatnonzero(nearest == reference)
        members = members[np.argsort(rows.angles[members, reference])]
        for indices in np.array_split(members, -(-len(members) // _TILE_ROWS)):
            tile_rows = rows.take(indices)
            yield Tile(
                tile_rows,
                reference,
                tile_rows.angles.min(axis=0),
                tile_rows.angles.max(axis=0),
            )


def integer_scores(anchors: Vectors, rows: Vectors) -> np.ndarray:
    """Compute exact inner products, using faster doubles when no sum can reach 2 ** 53."""
    dtype = float if anchors.norms.max() * rows.norms.max() < 1 << 52 else np.int64
    return (anchors.components.astype(dtype) @ rows.components.astype(dtype).T).astype(
        np.int64
    )


def top_k_in_windows(
    anchors: Vectors,
    lows: np.ndarray,
    highs: np.ndarray,
    rows: Vectors,
    same_label: bool,
    count: int,
) -> np.ndarray:
    """Return the top ``count`` matches per window as (anchor index, window, id, score) rows.

    ``lows`` and ``highs`` hold each anchor's window bounds. If ``same_label`` is set, a match has
    the anchor's label and a different id; otherwise a different label. Ties go to the smaller id.
    """
    tiles, results = list(iter_tiles(rows)), []
    for start in range(0, len(lows), _ANCHORS_AT_ONCE):
        batch = slice(start, start + _ANCHORS_AT_ONCE)
        top_k = _TopKMatches(lows[batch], highs[batch], count)
        for tile in tiles:
            _search_tile(anchors.take(batch), tile, top_k, same_label)
        results.append(top_k.settle() + [start, 0, 0, 0])
    return np.concatenate(results)


class _TopKMatches:
    """Running top-k matches. Once a window is full, its lower bound rises to the k-th best score."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, count: int) -> None:
        is_nonempty = lows <= highs
        self.lows = np.where(is_nonempty, lows, np.iinfo(np.int64).max)
        self.highs = np.where(is_nonempty, highs, np.iinfo(np.int64).min)
        self._count = count
        self._matches = [np.empty((0, 4), np.int64)]
        self._unsettled = 0

    def offer(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        in_window = (self.lows[anchors] <= scores[:, None]) & (
            scores[:, None] <= self.highs[anchors]
        )
        pairs, windows = np.nonzero(in_window)
        self._matches.append(
            np.column_stack([anchors[pairs], windows, ids[pairs], scores[pairs]])
        )
        self._unsettled += len(pairs)
        if self._unsettled > self._count * self.lows.size:
            self.settle()

    def settle(self) -> np.ndarray:
        matches = np.concatenate(self._matches)
        windows = matches[:, 0] * self.lows.shape[1] + matches[:, 1]
        order = np.lexsort((matches[:, 2], -matches[:, 3], windows))
        ranks = np.arange(len(order)) - np.searchsorted(windows[order], windows[order])
        kth_best = matches[order[ranks == self._count - 1]]
        self.lows[kth_best[:, 0], kth_best[:, 1]] = kth_best[:, 3]
        self._matches, self._unsettled = [matches[order[ranks < self._count]]], 0
        return self._matches[0]


def _search_tile(
    anchors: Vectors, tile: Tile, top_k: _TopKMatches, same_label: bool
) -> None:
    min_scores, max_scores = tile.bounds(anchors)
    overlaps = (max_scores[:, None] >= top_k.lows) & (
        min_scores[:, None] <= top_k.highs
    )
    active = np.flatnonzero(overlaps.any(axis=1))
    anchors, rows = anchors.take(active), tile.rows
    low = top_k.lows[active].min(axis=1)[:, None]
    high = top_k.highs[active].max(axis=1)[:, None]
    min_scores, max_scores = tile.pair_bounds(anchors)
    is_candidate = (max_scores >= low) & (min_scores <= high)
    is_candidate &= (anchors.labels[:, None] == rows.labels) == same_label
    if same_label:
        is_candidate &= anchors.ids[:, None] != rows.ids
    anchor_idx = np.flatnonzero(is_candidate.any(axis=1))
    row_idx = np.flatnonzero(is_candidate.any(axis=0))
    if len(anchor_idx):
        scores = integer_scores(anchors.take(anchor_idx), rows.take(row_idx))
        is_match = (
            is_candidate[anchor_idx][:, row_idx]
            & (scores >= low[anchor_idx])
            & (scores <= high[anchor_idx])
        )
        i, j = np.nonzero(is_match)
        top_k.offer(active[anchor_idx[i]], rows.ids[row_idx[j]], scores[i, j])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return blocks.from_flat(matrix.ravel(), offsets).cast(pa.binary())


def _unpack_matrix(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    content, _ = blocks.to_flat(column.cast(pa.large_binary()).combine_chunks())
    return content.view(dtype).reshape(len(column), -1)
