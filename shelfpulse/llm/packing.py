"""Pack tokenised documents into training sequences by Karmarkar-Karp multiway differencing.

Each document fills as many full sequences as it can. The remainders are buffered in a *pool*, a
bounded group of consecutive documents in one task, and bin-packed into windows of near-equal
length. Encoding and packing run in a single pass, without shuffling texts or token ids.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shelfpulse.llm.blocks import as_bytes, iter_blocks, map_batches
from shelfpulse.llm.bpe import ENCODING_BLOCK_BYTES, Vocabulary
from shelfpulse.llm.bpe_codec import ID_TYPE

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)
_TOKENS_PER_BATCH = 1 << 19


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, stop: int | None = None) -> "_Piece":
        return _Piece(
            self.doc_id, self.doc_tokens, self.start + start, self.ids[start:stop]
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    eos_id: int = 0,
    min_gap: int = 16,
    pool_size: int = 2048,
) -> DataFrame:
    """Encode each text, append ``eos_id`` and pack the ids into sequences of ``capacity`` tokens.

    A pool holds the remainders of up to ``pool_size`` documents. Gaps of at least ``min_gap``
    tokens left after differencing are filled by splitting the least-loaded windows. If ``min_gap``
    equals ``capacity``, a document is only split when it is longer than a sequence.

    Returns one row per sequence: a unique ``sequence_id``, ``n_tokens``, ``token_ids`` and
    ``pieces``, each with its ``doc_id``, its ``start`` and ``length`` among the ``doc_tokens`` of
    that document, and its ``offset`` in the sequence. The ids are little-endian unsigned 32-bit
    integers, padded with ``eos_id`` to ``capacity`` unless their count is a power of two.

    A null or empty text encodes to just ``eos_id``, and texts are never truncated. Each row is a
    document, including duplicates and rows with a null id. Other columns are not read, and empty
    input gives empty output. Rows are sorted within each partition so task retries are
    deterministic; equal-length remainders are assigned in that order. Pools never span partitions.
    """
    if min(capacity, min_gap, pool_size) < 1:
        raise ValueError("capacity, min_gap and pool_size must be at least 1")
    bc_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        for batch in batches:
            blocks = iter_blocks(batch["text"], ENCODING_BLOCK_BYTES)
            rows = (
                row
                for block in blocks
                for row in as_bytes(bc_vocab.value.codec.encode(block))
            )
            for doc_id, row in zip(batch["doc_id"].to_pylist(), rows, strict=True):
                ids = np.frombuffer(row + eos_bytes, ID_TYPE)
                yield _Piece(doc_id, len(ids), 0, ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << 33)
        windows = _iter_windows(encode_documents(batches), capacity, min_gap, pool_size)
        rows = (
            _build_sequence(next(sequence_ids), window, capacity, eos_bytes)
            for window in windows
        )
        for batch_rows in batched(rows, max(_TOKENS_PER_BATCH // capacity, 1)):
            yield pa.RecordBatch.from_pylist(list(batch_rows), _SEQUENCES)

    texts = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    return map_batches(texts, pack_partition, from_arrow_schema(_SEQUENCES).toDDL())


def balance_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack items into windows of near-equal load. No item or window may exceed ``capacity``.

    The window count starts at its lower bound and grows to cover the overflow until all items fit.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError("an item is longer than a window")
    windows, window_count, overflow = [], 0, sum(lengths)
    while overflow:
        window_count += -(-overflow // capacity)
        windows = partition_by_differencing(lengths, window_count)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
    return [items for _, items in windows]


def partition_by_differencing(
    lengths: Sequence[int], window_count: int
) -> list[tuple[int, list[int]]]:
    """Return the load and items of each non-empty window, using the largest differencing method.

    Each item starts as its own partial partition. The two with the widest load spread are merged,
    pairing the heaviest window of one with the lightest of the other, until one remains. A partial
    partition is a heap of only its non-empty windows, so merge cost is bounded by the smaller side.
    """
    partials = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        _, order, max_load, windows = heapq.heappop(partials)
        _, _, other_max_load, others = heapq.heappop(partials)
        if len(windows) < len(others):
            windows, others = others, windows
        others.sort()
        to_merge = [
            heapq.heappop(windows)
            for _ in range(len(windows) + len(others) - window_count)
        ]
        max_load = max(max_load, other_max_load)
        for load, items in others:
            paired_load, paired_items = to_merge.pop() if to_merge else (0, [])
            heapq.heappush(windows, (load + paired_load, paired_items + items))
            max_load = max(max_load, load + paired_load)
        min_load = windows[0][0] if len(windows) == window_count else 0
        heapq.heappush(partials, (min_load - max_load, order, max_load, windows))
    return partials[0][-1] if partials else []


def _iter_windows(
    documents: Iterable[_Piece], capacity: int, min_gap: int, pool_size: int
) -> Iterator[list[_Piece]]:
    pool = []
    for document in documents:
        tail_start = document.doc_tokens - document.doc_tokens % capacity
        for start in range(0, tail_start, capacity):
            yield [document.part(start, start + capacity)]
        if tail_start < document.doc_tokens:
            # Copy the slice so that the pool does not keep a long document's full array in memory.
            pool.append(
                document._replace(
                    start=tail_start, ids=document.ids[tail_start:].copy()
                )
            )
        if len(pool) == pool_size:
            yield from _pack_pool(pool, capacity, min_gap)
            pool = []
    yield from _pack_pool(pool, capacity, min_gap)


def _window_token_count(window: Sequence[_Piece]) -> int:
    return sum(len(piece.ids) for piece in window)


def _pack_pool(
    pool: Sequence[_Piece], capacity: int, min_gap: int
) -> Iterator[list[_Piece]]:
    """Bin-pack a pool, then fill the largest gaps with pieces from the least-loaded windows."""
    assignments = balance_windows([len(piece.ids) for piece in pool], capacity)
    windows = sorted(
        ([pool[item] for item in items] for items in assignments),
        key=_window_token_count,
    )
    gaps = [
        gap if (gap := capacity - _window_token_count(window)) >= min_gap else 0
        for window in windows
    ]
    n_removed, free_space = 0, sum(gaps)
    while n_removed < len(windows) and free_space >= gaps[
        n_removed
    ] + _window_token_count(windows[n_removed]):
        free_space -= gaps[n_removed] + _window_token_count(windows[n_removed])
        n_removed += 1
    unassigned = [piece for window in windows[:n_removed] for piece in window]
    for window, gap in zip(windows[n_removed:], gaps[n_removed:], strict=True):
        while gap and unassigned:
            piece = unassigned.pop()
            if len(piece.ids) > gap:
                unassigned.append(piece.part(gap))
            window.append(piece.part(0, gap))
            gap -= len(window[-1].ids)
        yield window


def _build_sequence(
    sequence_id: int, window: Sequence[_Piece], capacity: int, pad_token: bytes
) -> dict:
    pieces, n_tokens = [], 0
    for piece in window:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        n_tokens += len(piece.ids)
    pad_length = 0 if n_tokens.bit_count() == 1 else capacity - n_tokens
    ids = b"".join(piece.ids for piece in window) + pad_token * pad_length
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "token_ids": ids,
        "pieces": pieces,
    }
