"""A minimal perfect hash for 64-bit keys, using hash-and-displace (Belazzougui et al., 2009)."""

import numpy as np

from shelfpulse.llm.blocks import mixed, lengths_to_offsets

# Odd multipliers with well-distributed bits: one hashes a key to its bucket, the other to its slot.
_TO_BUCKET = np.uint64(0x9E3779B97F4A7C15)
_TO_SLOT = np.uint64(0xD6E8FEB86659FD93)
_FROM_SLOT = np.uint64(pow(int(_TO_SLOT), -1, 1 << 64))


class PerfectHash:
    """Maps n distinct keys to their values using exactly n slots, without probing.

    Keys are hashed into buckets, and each bucket has a seed that maps its keys to unique slots.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        if not 0 < len(np.unique(keys)) == len(keys):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._seeds = np.zeros(len(keys), np.uint64)
        self._choose_seeds(keys)
        order = np.argsort(self.slots(keys))
        self._keys = keys[order]
        self._values = values[order]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return self._scaled(
            keys ^ self._seeds[self._scaled(keys, _TO_BUCKET)], _TO_SLOT
        )

    def get(self, keys: np.ndarray, default: int) -> np.ndarray:
        slots = self.slots(keys)
        return np.where(self._keys[slots] == keys, self._values[slots], default)

    def _scaled(self, keys: np.ndarray, multiplier: np.uint64) -> np.ndarray:
        return ((keys * multiplier >> 32) * len(self._seeds) >> 32).view(np.int64)

    def _choose_seeds(self, keys: np.ndarray) -> None:
        """Find collision-free seeds, largest buckets first, vectorised over same-size buckets."""
        n_keys = len(keys)
        buckets = self._scaled(keys, _TO_BUCKET)
        sizes = np.bincount(buckets, minlength=n_keys)
        keys = keys[np.argsort(buckets)]
        offsets = lengths_to_offsets(sizes)
        occupied = np.zeros(n_keys, bool)
        for size in range(sizes.max(), 1, -1):
            pending = np.flatnonzero(sizes == size)
            while len(pending):
                self._seeds[pending] = mixed(self._seeds[pending] + _TO_BUCKET)
                bucket_keys = keys[offsets[pending, None] + np.arange(size)]
                slots = self._scaled(bucket_keys ^ self._seeds[pending, None], _TO_SLOT)
                slot_counts = np.bincount(slots.ravel(), minlength=n_keys)
                collision_free = ((slot_counts[slots] == 1) & ~occupied[slots]).all(
                    axis=1
                )
                occupied[slots[collision_free]] = True
                pending = pending[~collision_free]
        # Single-key buckets need no search: solve for the seed that maps the key to a free slot.
        singletons = np.flatnonzero(sizes == 1)
        free_slots = np.flatnonzero(~occupied).astype(np.uint64)
        products = ((free_slots << 32) + (n_keys - 1)) // n_keys << 32
        self._seeds[singletons] = products * _FROM_SLOT ^ keys[offsets[singletons]]
