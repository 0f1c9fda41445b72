"""Encode and decode a corpus with a pretrained byte-level BPE vocabulary, without a shuffle."""

import base64
import json
from dataclasses import dataclass, field
from functools import cache, cached_property
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shelfpulse.llm.blocks import (
    ARROW_BATCH_BYTES,
    byte_lengths,
    repartition_if_small,
    with_computed_columns,
)
from shelfpulse.llm.bpe_codec import ID_TYPE, BpeCodec

# Each distinct word is encoded once per block, so size blocks to hold a whole Arrow batch.
ENCODING_BLOCK_BYTES = ARROW_BATCH_BYTES * 5 // 4


@cache
def unknown_to_tokenizers() -> str:
    """Build a character class of the Unicode letters and digits too new for ``tokenizers``.

    The ``regex`` module supports a newer Unicode version than the tokenizer libraries, which split
    these characters off as symbols. ``tokenizers`` is queried once, here; workers never import it.
    """
    from tokenizers import Regex, normalizers

    alphanumeric = r"[\p{L}\p{N}]"
    # All letters and digits are in the first four Unicode planes.
    known = "".join(
        regex.findall(f"{alphanumeric}+", "".join(map(chr, range(4 << 16))))
    )
    unsupported = normalizers.Replace(Regex(f"{alphanumeric}+"), "").normalize_str(
        known
    )
    runs = groupby(enumerate(unsupported), lambda item: ord(item[1]) - item[0])
    spans = ("".join(character for _, character in run) for _, run in runs)
    return r"[\p{Cn}" + "".join(f"{span[0]}-{span[-1]}" for span in spans) + "]"


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and their ranks. The lookup tables are built lazily on the workers."""

    ranks: dict[bytes, int]
    unassigned: str = field(default_factory=unknown_to_tokenizers)

    @cached_property
    def codec(self) -> BpeCodec:
        return BpeCodec(self.ranks, self.unassigned)


def load_ranks(path: str) -> Vocabulary:
    """Read a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in entries})


def load_tokenizer_json(path: str) -> Vocabulary:
    """Read a ``tokenizers`` JSON file. Special tokens are treated as ordinary text.

    Raises ``ValueError`` unless it is plain byte-level BPE whose ids follow the merge order.
    """
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    is_plain = pre_tokenizer.get("type") == "ByteLevel" and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if (
        not is_plain
        or not pre_tokenizer.get("use_regex", True)
        or tokenizer.get("normalizer")
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError(f"the ids of {path} do not follow the order of its merges")
    # This format maps printable bytes to themselves and the rest, in order, to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = dict(enumerate(sorted(set(range(256)) - set(printable)), 0x100))
    special = {token["content"] for token in tokenizer.get("added_tokens", ())}
    ordinary = (
        (token, rank) for token, rank in model["vocab"].items() if token not in special
    )
    return Vocabulary(
        {
            token.translate(unprintable).encode("latin-1"): rank
            for token, rank in ordinary
        }
    )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, as little-endian unsigned 32-bit integers, and their count ``n_tokens``.

    Each row is encoded independently, without truncation or deduplication. Null and empty texts
    have no ids, and invalid UTF-8 is treated as U+FFFD. Other columns, nulls included, pass through
    unless they share a name with an output column. Empty input produces empty output.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_block(block: pa.Array) -> dict:
        ids = broadcast_vocab.value.codec.encode(block)
        counts = byte_lengths(ids) // ID_TYPE.itemsize
        return {"token_ids": ids.cast(pa.binary()), "n_tokens": counts}

    fields = {"token_ids": "binary", "n_tokens": "bigint"}
    return with_computed_columns(
        repartition_if_small(docs),
        encode_block,
        fields,
        block_bytes=ENCODING_BLOCK_BYTES,
    )


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may end mid-character if truncated.

    Null ids decode to empty bytes. Rows and other columns are handled as in ``encode_texts``.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_block(block: pa.Array) -> dict:
        return {"decoded": broadcast_vocab.value.codec.decode(block).cast(pa.binary())}

    return with_computed_columns(
        encoded, decode_block, {"decoded": "binary"}, source="token_ids"
    )
