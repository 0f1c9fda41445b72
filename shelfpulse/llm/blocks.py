"""Run NumPy code over a text column in size-bounded blocks, without splitting any text."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import shelfpulse
from shelfpulse.frames import has_column
from shelfpulse.sizing import is_small_input

# A block of this size and its intermediate arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 18
ARROW_BATCH_BYTES = 12 << 20
_CACHE_LINE = 64
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Limit the memory use of Python workers and make the library importable on them.

    Arrow batches are capped at ``ARROW_BATCH_BYTES`` unless the session sets its own limit. In
    local mode the library is added to the workers' ``PYTHONPATH``; on a cluster use ``--py-files``.
    """
    sc = spark.sparkContext
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    if sc.master.startswith("local"):
        paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
        paths.append(str(Path(shelfpulse.__file__).parents[1]))
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, dict.fromkeys(paths))
        )


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition an input too small to parallelise by file splits; return others unchanged."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(parallelism) if is_small_input(docs) else docs


def map_batches(df: DataFrame, compute: Callable, schema: str) -> DataFrame:
    """Configure the Python workers, then apply ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(compute, schema)


def with_computed_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], dict],
    fields: dict[str, str],
    source: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` returns for each block, replacing any of the same name.

    ``fields`` maps their names to Spark types. Only the ``source`` column is sent to Python, once.
    """

    @F.arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def compute_blocks(texts: pa.Array) -> pa.Array:
        results = map(compute, iter_blocks(texts, block_bytes))
        columns = ([result[name] for name in fields] for result in results)
        rows = pa.concat_arrays(
            [pa.StructArray.from_arrays(c, list(fields)) for c in columns]
        )
        # Workers are reused across tasks, and Arrow's allocator would retain their peak memory.
        pa.default_memory_pool().release_unused()
        return rows

    prepare_workers(docs.sparkSession)
    temp_col = unique_column_name(docs, "computed")
    # Catalyst would duplicate a deterministic UDF call into each filter and chained call using it.
    computed = docs.withColumn(temp_col, compute_blocks.asNondeterministic()(source))
    return computed.withColumns({name: F.col(temp_col)[name] for name in fields}).drop(
        temp_col
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return unique_column_name(df, f"_{name}") if has_column(df, name) else name


def document_key() -> Column:
    """Build a key that identifies and orders documents, even with null or duplicate ids."""
    # Match the type read back from Parquet so that joins need no cast and keep their partitioning.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def iter_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``block_bytes``, replacing nulls with empty strings.

    An oversized text gets its own block.
    """
    is_string = pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type)
    texts = pc.fill_null(
        texts.cast(pa.large_string() if is_string else pa.large_binary()), ""
    )
    offsets = lengths_to_offsets(byte_lengths(texts) + 64)
    start = 0
    while start < len(texts):
        stop_at_limit = (
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        )
        stop = max(stop_at_limit, start + 1)
        yield texts[start:stop]
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that short rows do not span two cache lines."""
    buffer = np.empty(values.nbytes + _CACHE_LINE, np.uint8)
    content = buffer[-buffer.ctypes.data % _CACHE_LINE :][: values.nbytes]
    copy = content.view(values.dtype).reshape(values.shape)
    copy[...] = values
    return copy


def to_flat(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a block's bytes and the offsets of its texts within that view."""
    _, offset_buffer, content = block.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(block) + 1, 8 * block.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``content`` as a zero-copy Arrow binary array, split at ``offsets``."""
    byte_offsets = np.multiply(offsets, content.itemsize, dtype=np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_pieces(pieces: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each range of ``pieces`` between ``offsets`` into one byte string."""
    content, byte_offsets = to_flat(pieces)
    return from_flat(content, byte_offsets[offsets])


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to a NumPy array of Python ``bytes`` objects."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_texts(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(texts)), np.uint64, len(texts)
    )


def mixed(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def numbered(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the indices and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


class Words(NamedTuple):
    """The words of a block in order, dictionary-encoded as indices into ``distinct``."""

    codes: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, block: pa.Array) -> "Words":
        lists = pc.ascii_split_whitespace(block)
        tokens = lists.flatten()
        is_word = byte_lengths(tokens) > 0
        return cls(
            *numbered(tokens.filter(is_word)),
            lengths_to_offsets(is_word)[lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the index of its source text in the block."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)
