"""The byte-level BPE codec that tasks apply to a block of texts.

Pre-tokens that are already in the vocabulary are looked up with a minimal perfect hash. Each
remaining one becomes a linked list of bytes, and a heap selects the lowest-ranked adjacent pair to
merge, leftmost first, until no pair is a token. Ids are stored as little-endian uint32 values.
"""

import heapq
from collections.abc import Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from shelfpulse.llm import blocks
from shelfpulse.llm.perfect_hash import PerfectHash

# Byte-level BPE pre-tokenizer pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")

_PRE_TOKENS = regex.compile(SPLIT_PATTERN)
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_PLACE_BITS = 6
_CELLS_PER_BATCH = 1 << 16
_SPANS_PER_BATCH = 1 << 16


class BpeCodec:
    """Encoder and decoder for a vocabulary that maps byte strings to ranks (token ids).

    ``unassigned`` is a regex character class of code points to exclude from letters and digits.
    """

    def __init__(self, ranks: Mapping[bytes, int], unassigned: str = r"\p{Cn}"):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        pattern = regex.sub(
            r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{unassigned}]", SPLIT_PATTERN
        )
        self._pre_tokens_beyond_ascii = regex.compile(pattern, regex.VERSION1)
        self._ranks = dict(ranks)
        self._no_token = max(ranks.values()) + 1
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(self._no_token + 1)), pa.large_binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        ids = np.array(list(id_to_token))
        self._whole = PerfectHash(blocks.hash_texts(self._tokens.take(ids)), ids)
        pairs = {self._no_token << 32 | self._no_token: self._no_token}
        for token, rank in ranks.items():
            for left, right in ((token[:i], token[i:]) for i in range(1, len(token))):
                if left in ranks and right in ranks:
                    pairs[ranks[left] << 32 | ranks[right]] = rank
        self._pairs = PerfectHash(
            np.array(list(pairs), np.uint64), np.array(list(pairs.values()))
        )

    def encode(self, block: pa.Array) -> pa.Array:
        """Encode each text in the block to token ids.

        The space before a word always starts a new pre-token, so texts are first split there, and
        each distinct span in the block is encoded once.
        """
        content, offsets = blocks.to_flat(block)
        is_boundary = np.append(content == ord(" "), True)
        is_boundary[: len(content[1:])] &= ~_MAY_BEGIN_SPACE[content[1:]]
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        codes, spans = blocks.numbered(blocks.from_flat(content, boundaries))
        starts = range(0, max(len(spans), 1), _SPANS_PER_BATCH)
        ids = pa.concat_arrays(
            [self._encode_spans(spans.slice(i, _SPANS_PER_BATCH)) for i in starts]
        )
        return blocks.concat_pieces(
            ids.take(codes), np.searchsorted(boundaries, offsets)
        )

    def decode(self, block: pa.Array) -> pa.Array:
        """Decode each row of token ids to bytes. Raises ``ValueError`` for out-of-vocabulary ids."""
        content, offsets = blocks.to_flat(block)
        tokens = self._tokens.take(np.minimum(content.view(ID_TYPE), self._no_token))
        if tokens.null_count or (offsets % ID_TYPE.itemsize).any():
            raise ValueError("these are not ids of this vocabulary")
        return blocks.concat_pieces(tokens, offsets // ID_TYPE.itemsize)

    def _encode_spans(self, spans: pa.Array) -> pa.Array:
        texts = (span.decode(errors="replace") for span in blocks.as_bytes(spans))
        split_ascii = _PRE_TOKENS.findall
        split_unicode = self._pre_tokens_beyond_ascii.findall
        splits = [
            split_ascii(text) if text.isascii() else split_unicode(text)
            for text in texts
        ]
        pre_tokens = pa.array(list(chain.from_iterable(splits)), pa.large_binary())
        codes, distinct = blocks.numbered(pre_tokens)
        offsets = blocks.lengths_to_offsets(
            np.fromiter(map(len, splits), np.int64, len(splits))
        )
        return blocks.concat_pieces(
            self._encode_pre_tokens(distinct).take(codes), offsets
        )

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        ids = self._whole.get(blocks.hash_texts(pre_tokens), self._no_token)
        is_token = pc.fill_null(pc.equal(self._tokens.take(ids), pre_tokens), False)
        is_token = is_token.to_numpy(zero_copy_only=False)
        indices = [np.flatnonzero(is_token)]
        encoded = [
            blocks.from_flat(
                ids[is_token].astype(ID_TYPE), np.arange(len(indices[0]) + 1)
            )
        ]
        length_bits = np.frexp(blocks.byte_lengths(pre_tokens))[1]
        for bits in np.unique(length_bits[~is_token]).tolist():
            bucket = np.flatnonzero(~is_token & (length_bits == bits))
            batch_size = max(_CELLS_PER_BATCH >> bits, 1)
            for start in range(0, len(bucket), batch_size):
                indices.append(bucket[start : start + batch_size])
                batch = pre_tokens.take(indices[-1])
                if bits <= _PLACE_BITS:
                    encoded.append(self._merge_together(batch, 1 << bits))
                else:
                    merged = map(self._merge_alone, blocks.as_bytes(batch))
                    encoded.append(pa.array(merged, pa.large_binary()))
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(indices)))

    def _merge_together(self, pre_tokens: pa.Array, width: int) -> pa.Array:
        """Apply vectorised merges to pre-tokens shorter than ``width``, one pair each per iteration.

        Each pre-token has a linked list of cells, ending in a sentinel, and a tournament heap: the
        leaves are the pairs starting at each cell, and a parent is the minimum of its children.
        """
        content, offsets = blocks.to_flat(pre_tokens)
        cells = np.arange(len(pre_tokens) * width)
        tokens = np.full(len(cells), self._no_token)
        tokens[(np.arange(width) < np.diff(offsets)[:, None]).ravel()] = self._byte_ids[
            content
        ]
        next_idx = np.roll(cells, -1)
        prev_idx = np.roll(cells, 1)

        def get_pair_priorities(starts: np.ndarray) -> np.ndarray:
            keys = (tokens[starts] << 32 | tokens[next_idx[starts]]).view(np.uint64)
            return self._pairs.get(keys, self._no_token) << _PLACE_BITS | starts & (
                width - 1
            )

        no_pair = self._no_token << _PLACE_BITS
        heap = [get_pair_priorities(cells)]
        while len(heap[-1]) > len(pre_tokens):
            heap.append(np.minimum(heap[-1][::2], heap[-1][1::2]))
        while len(rows := np.flatnonzero(heap[-1] < no_pair)):
            best = heap[-1][rows]
            left = rows * width + (best & (width - 1))
            right = next_idx[left]
            tokens[left], tokens[right] = best >> _PLACE_BITS, self._no_token
            next_idx[left] = successor = next_idx[right]
            prev_idx[successor] = left
            changed = np.concatenate([prev_idx[left], left])
            heap[0][changed], heap[0][right] = get_pair_priorities(changed), no_pair
            changed = np.concatenate([changed, right])
            for children, parents in pairwise(heap):
                min_child = np.minimum(children[changed], children[changed ^ 1])
                changed >>= 1
                parents[changed] = min_child
        is_token = tokens != self._no_token
        counts = is_token.reshape(-1, width).sum(axis=1)
        return blocks.from_flat(
            tokens[is_token].astype(ID_TYPE), blocks.lengths_to_offsets(counts)
        )

    def _merge_alone(self, pre_token: bytes) -> bytes:
        """Apply merges to a single long pre-token in O(n log n), skipping stale heap entries."""
        size = len(pre_token)
        next_idx = list(range(1, size + 2))
        prev_idx = list(range(-1, size))
        heap = []

        def push_pair(start: int) -> None:
            if start >= 0 and (stop := next_idx[next_idx[start]]) <= size:
                if (rank := self._ranks.get(pre_token[start:stop])) is not None:
                    heapq.heappush(heap, (rank, start, stop))

        for start in range(size):
            push_pair(start)
        is_start = [True] * size
        while heap:
            _, start, stop = heapq.heappop(heap)
            if is_start[start] and next_idx[next_idx[start]] == stop:
                is_start[next_idx[start]] = False
                next_idx[start], prev_idx[stop] = stop, start
                push_pair(prev_idx[start])
                push_pair(start)
        ids = [
            self._ranks[pre_token[i : next_idx[i]]] for i in range(size) if is_start[i]
        ]
        return np.array(ids, ID_TYPE).tobytes()
