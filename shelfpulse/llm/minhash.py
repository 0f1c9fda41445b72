"""Word shingling and one-permutation MinHash signatures for blocks of texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfpulse.llm import blocks

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.iinfo(np.uint64).max


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ASCII-lowercased ``width``-word shingles. A shorter text is one shingle."""
    words = text.lower().split()
    return set(
        zip(*(words[start:] for start in range(min(width, len(words)))), strict=False)
    )


def hash_shingles(block: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, deduplicated 64-bit hashes of each text's ``shingles``."""
    words = blocks.Words.of(pc.ascii_lower(block))
    # Zero-pad each text so that one shorter than ``width`` still forms a full shingle.
    starts = words.offsets[:-1] + width * np.arange(len(block))
    padded = np.zeros(len(words.codes) + width * (len(block) + 1), np.uint64)
    positions = np.arange(len(words.codes)) + width * words.owners
    padded[positions] = blocks.hash_texts(words.distinct)[words.codes]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = (hashes ^ hashes >> 32) * _MULTIPLIER + padded[offset : offset - width]
    hashes = blocks.mixed(hashes)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + n])
        for start, n in zip(starts, counts, strict=True)
    )
    return [
        np.concatenate([arr[:1], arr[1:][arr[1:] != arr[:-1]]]) for arr in sorted_hashes
    ]


def compute_signatures(shingle_sets: Sequence[np.ndarray], bins: int) -> np.ndarray:
    """Return a signature of ``bins`` values per set, using one-permutation hashing.

    The hash range is split into bins, and each bin keeps its minimum (Li et al., 2012). The
    probability that two sets agree in a bin equals their Jaccard similarity.
    """
    values = np.concatenate(shingle_sets)
    row_offsets = np.repeat(
        np.arange(len(shingle_sets)) * bins, [len(s) for s in shingle_sets]
    )
    flat_indices = row_offsets + ((values >> 32) * bins >> 32).view(np.int64)
    minima = np.full(len(shingle_sets) * bins, _EMPTY)
    np.minimum.at(minima, flat_indices, values)
    return _densify(minima.reshape(len(shingle_sets), bins))


def _densify(minima: np.ndarray) -> np.ndarray:
    """Fill empty bins using optimal densification (Shrivastava, 2017).

    Each empty bin follows its own random probe sequence, the same for all sets, and copies the
    value of the first bin that was originally non-empty.
    """
    bins = minima.shape[1]
    is_filled = minima != _EMPTY
    dense = minima.copy()
    rows, columns = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    n_probes = 0
    while len(rows):
        # Double the number of probes each round, since only very small sets need many.
        attempts = np.arange(
            n_probes * bins, (2 * n_probes + 1) * bins, dtype=np.uint64
        )
        probes = (
            (blocks.mixed(attempts + _MULTIPLIER) % bins)
            .view(np.int64)
            .reshape(-1, bins)
        )
        candidates = minima[rows, probes[:, columns]]
        fill = candidates[(candidates != _EMPTY).argmax(axis=0), np.arange(len(rows))]
        dense[rows, columns] = fill
        rows = rows[fill == _EMPTY]
        columns = columns[fill == _EMPTY]
        n_probes = 2 * n_probes + 1
    return dense


def band_buckets(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each band of each signature to an LSH bucket, seeded with the band index."""
    buckets = np.arange(bands, dtype=np.uint64)
    for values in np.split(signatures, signatures.shape[1] // bands, axis=1):
        buckets = blocks.mixed(buckets * _MULTIPLIER + values)
    return buckets.view(np.int64)
