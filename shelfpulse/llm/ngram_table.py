"""Extract word n-grams from a block of texts and intern them in open-addressing hash tables.

Here a *word* is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
An n-gram is a run of words within one text, joined by single spaces. Tables are built per batch.
"""

import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfpulse.llm import blocks, short_hashes
from shelfpulse.llm.short_hashes import STRIPE

# Number of n-gram start positions per batch, regardless of text length.
WORDS_PER_BATCH = 1 << 16
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# For each length, a bitmask selecting the used bytes of a fixed-width string.
_LENGTH_MASKS = (np.tri(STRIPE, k=-1, dtype=np.uint8) * 255).view(np.uint64)
_EMPTY_SLOT = -1


class Ngrams(NamedTuple):
    """N-grams stored as byte strings that contain no NUL bytes.

    Short n-grams are fixed-width and sorted by length, with ``bounds`` holding the offset of each
    length from 0 up. Longer n-grams are Python objects.
    """

    strings: np.ndarray
    bounds: np.ndarray | None = None

    def keys(self) -> np.ndarray:
        return self._hashed(short_hashes.xxh64, xxhash.xxh64_intdigest)

    def checksums(self) -> np.ndarray:
        return self._hashed(short_hashes.crc32, zlib.crc32)

    def take(self, sorted_indices: np.ndarray) -> "Ngrams":
        bounds = (
            None
            if self.bounds is None
            else np.searchsorted(sorted_indices, self.bounds)
        )
        return Ngrams(self.strings.take(sorted_indices), bounds)

    def _hashed(self, batch_hash: Callable, scalar_hash: Callable) -> np.ndarray:
        if self.bounds is None:
            return np.fromiter(
                map(scalar_hash, self.strings), np.uint64, len(self.strings)
            )
        rows = self.strings.view(np.uint8).reshape(-1, STRIPE)
        hashes = np.empty(len(rows), np.uint64)
        for length, (start, stop) in enumerate(pairwise(self.bounds.tolist())):
            if start < stop:
                hashes[start:stop] = batch_hash(rows[start:stop, :length])
        return hashes


class NgramTable(NamedTuple):
    """Hash table holding the bucket and count of each distinct n-gram. Empty slots have count 0."""

    buckets: np.ndarray
    counts: np.ndarray
    # The slot of each occurrence.
    slots: np.ndarray

    @classmethod
    def of(cls, ngrams: Ngrams, bucket_count: int) -> "NgramTable":
        """Intern n-grams using vectorised linear probing on their XXH64 keys.

        A slot stores the index of the occurrence inserted there. A match requires equal keys and
        then equal bytes, so hash collisions are safe. The bucket, the CRC-32 modulo
        ``bucket_count``, is computed once per slot.
        """
        keys, strings = ngrams.keys(), ngrams.strings
        size = 1 << (3 * len(keys) // 2).bit_length()
        table = np.full(size, _EMPTY_SLOT, np.int32)
        slots = (keys & np.uint64(size - 1)).view(np.int64)
        pending = occurrences = np.arange(len(keys))
        while len(pending):
            probe_slots = slots.take(pending)
            entries = table.take(probe_slots)
            table[probe_slots] = np.where(entries == _EMPTY_SLOT, pending, entries)
            entries = table.take(probe_slots)
            conflicts = np.flatnonzero(entries != pending)
            pending = pending.take(conflicts)
            entries = entries.take(conflicts)
            differs = keys.take(entries) != keys.take(pending)
            hits = np.flatnonzero(~differs)
            differs[hits] = strings.take(entries.take(hits)) != strings.take(
                pending.take(hits)
            )
            pending = pending.compress(differs)
            slots[pending] = (slots.take(pending) + 1) & (size - 1)
        inserted = np.flatnonzero(table.take(slots) == occurrences)
        buckets = np.zeros(size, np.int32)
        buckets[slots.take(inserted)] = ngrams.take(inserted).checksums() % np.uint64(
            bucket_count
        )
        return cls(buckets, np.bincount(slots, minlength=size), slots)


class WordRuns(NamedTuple):
    """The words of a block, each followed by one space, so that any n-gram is a contiguous slice.

    The last entry of ``starts`` is the offset just past the final space. ``owners`` maps each word
    to the index of its text in the block.
    """

    content: np.ndarray
    starts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, block: pa.Array) -> "WordRuns":
        data, bounds = blocks.to_flat(pc.ascii_lower(block))
        delimited = np.insert(data, bounds, ord(" "))
        in_word = _IS_WORD_BYTE.take(delimited)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        delimited[ends], in_word[ends] = ord(" "), True
        counts = np.diff(np.searchsorted(starts, bounds + np.arange(len(bounds))))
        return cls(
            np.pad(delimited[in_word], (0, STRIPE)),
            blocks.lengths_to_offsets(ends - starts + 1),
            np.repeat(np.arange(len(block)), counts),
        )

    def tables(
        self, max_n: int, bucket_count: int
    ) -> Iterator[tuple[NgramTable, np.ndarray]]:
        """Yield tables of all n-grams of up to ``max_n`` words, with each occurrence's text index.

        Each batch produces one table for its short n-grams and one for the few long ones.
        """
        for batch_start in range(0, len(self.owners), WORDS_PER_BATCH):
            spans = (self._spans(batch_start, n) for n in range(1, max_n + 1))
            starts, lengths, text_ids = map(np.concatenate, zip(*spans, strict=True))
            capped = np.minimum(lengths, STRIPE).astype(np.uint8)
            bounds = blocks.lengths_to_offsets(
                np.bincount(capped, minlength=STRIPE)[:STRIPE]
            )
            short, long = np.split(np.argsort(capped, kind="stable"), bounds[-1:])
            short_ngrams = Ngrams(self._fixed_width(starts.take(short), bounds), bounds)
            yield NgramTable.of(short_ngrams, bucket_count), text_ids.take(short)
            slices = map(
                slice, starts[long].tolist(), (starts[long] + lengths[long]).tolist()
            )
            strings = (self.content.data[byte_slice].tobytes() for byte_slice in slices)
            yield NgramTable.of(
                Ngrams(np.fromiter(strings, object)), bucket_count
            ), text_ids[long]

    def _spans(self, offset: int, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and text index of each n-gram in the batch at word ``offset``."""
        end_text_ids = self.owners[offset + n - 1 :][:WORDS_PER_BATCH]
        first_words = offset + np.flatnonzero(
            self.owners[offset : offset + len(end_text_ids)] == end_text_ids
        )
        starts = self.starts.take(first_words)
        return (
            starts,
            self.starts.take(first_words + n) - starts - 1,
            self.owners.take(first_words),
        )

    def _fixed_width(self, starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        count = len(self.content) - STRIPE + 1
        strings = np.ndarray(count, f"S{STRIPE}", self.content, strides=1)[starts]
        strings.view(np.uint64)[:] &= np.repeat(
            _LENGTH_MASKS, np.diff(bounds), axis=0
        ).ravel()
        return strings
