"""Vectorised XXH64 and CRC-32 for short byte strings, avoiding a Python call per string.

Both take a byte matrix with one string per row. Strings must be shorter than ``STRIPE``.
"""

import zlib

import numpy as np

# XXH64 processes inputs of at least this length in stripes; those are left to the library.
STRIPE = 32
# The five XXH64 prime constants.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)
# CRC is linear, so a byte's contribution depends only on its value and its offset from the end.
_CRC_TERMS = np.array(
    [
        [
            zlib.crc32(bytes([byte]) + bytes(n)) ^ zlib.crc32(bytes(n + 1))
            for byte in range(256)
        ]
        for n in range(STRIPE)
    ],
    np.uint32,
)


def xxh64(rows: np.ndarray) -> np.ndarray:
    """Hash each row with seed 0: 8-byte lanes, a 4-byte word, single bytes, then the avalanche."""
    length = rows.shape[1]
    state = np.full(len(rows), _P5 + np.uint64(length))
    for lane in rows[:, : length & ~7].view("<u8").T:
        state = _rotate_left(state ^ _rotate_left(lane * _P2, 31) * _P1, 27) * _P1 + _P4
    for word in rows[:, length & ~7 : length & ~3].view("<u4").T:
        state = _rotate_left(state ^ word * _P1, 23) * _P2 + _P3
    for byte in rows[:, length & ~3 :].T:
        state = _rotate_left(state ^ byte * _P5, 11) * _P1
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def crc32(rows: np.ndarray) -> np.ndarray:
    checksums = np.full(len(rows), zlib.crc32(bytes(rows.shape[1])), np.uint32)
    for terms, column in zip(_CRC_TERMS, rows.T[::-1], strict=False):
        checksums ^= terms.take(column)
    return checksums


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
