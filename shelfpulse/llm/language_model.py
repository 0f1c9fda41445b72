"""Score texts with a hashed maximum-entropy language model trained on the full corpus.

Texts are tokenised into ASCII-lowercased words followed by an end-of-text token. Each training
token gets its own slot (token id), used both as a prediction target and in the context features of
later tokens. All out-of-vocabulary tokens share one extra slot. Slots are sorted by suffix so that
similar words share classes.

The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded set of the most frequent
tokens (the head) is broadcast, and the slots of rarer tokens are looked up with a join.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.frames import (
    aggregate,
    quoted_columns,
    with_columns,
    has_column,
    project,
)
from shelfpulse.functions.sql import comma_join, double
from shelfpulse.llm import blocks, mixing
from shelfpulse.llm.distributed import with_running_total
from shelfpulse.llm.maxent import MaxEnt, Shape, Slots
from shelfpulse.workspace import stage

SMOOTHING = 0.1
# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = ""
_BLOCK_BYTES = 4 << 20
# Tokens with the same suffix and count bucket (two per power of two) get the same initial mass.
_COUNT_BAND = "int(2 * log2(n))"
# Tokens a learner reads per weight row of a feature, so its update is smaller than its input.
_TOKENS_PER_ROW = 16
_UNKNOWN_ENDING = 1 << 16
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RESULT_COLUMNS = ("n_tokens", "n_known", "unigram_score", "model_score")


@dataclass(frozen=True)
class Lexicon:
    """Slots and counts of the most frequent tokens, broadcast so they skip the vocabulary join."""

    head: pa.Array
    head_slots: np.ndarray
    head_counts: np.ndarray
    unknown_slot: int


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    maxent: MaxEnt


def train_language_model(docs: DataFrame, *args, **kwargs) -> LanguageModel:
    """Train a model on all texts, forwarding extra arguments to ``train_and_score``."""
    texts = docs.select(
        *(name for name in ("doc_id", "text") if has_column(docs, name))
    )
    return train_and_score(texts, "true", *args, **kwargs)[0]


def train_and_score(
    docs: DataFrame,
    train_filter: str,
    exchanges: int = 3,
    learning_rate: float = 1.0,
    head_size: int = 1 << 18,
    shape: Shape | Callable[[int], Shape] = Shape.for_corpus,
    learner_tokens: int | None = None,
) -> tuple[LanguageModel, DataFrame]:
    """Train on rows matching ``train_filter``; return the model and ``score_texts`` for all rows.

    All training tokens are counted, then the weights are fitted in a single epoch split into
    ``exchanges`` rounds. Each round partitions its rows by a hash of text and id across learners,
    one per task, with about ``learner_tokens`` tokens each. Learners run gradient descent from the
    shared weights, and their updates are merged per weight row (see ``mixing``). The model is
    therefore independent of input partitioning and core count. ``shape`` may be a function of the
    token count. By default, learner size scales with it to keep shuffle volume proportional to the
    corpus.

    Three bounded results are collected to the driver: one merged weight update per round, the
    ``head_size`` most frequent short tokens, and one row per two-byte suffix and count bucket.
    """
    hash_columns = "text, doc_id" if has_column(docs, "doc_id") else "text"
    rows = _wrap_passthrough(
        docs,
        lot=f"if({train_filter}, shiftrightunsigned(xxhash64({hash_columns}), 1), NULL)",
    )
    with _shuffle_cleanup(docs.sparkSession):
        model = _init_model(docs.filter(train_filter).select("text"), head_size, shape)
        learner_tokens = learner_tokens or _TOKENS_PER_ROW << model.maxent.shape.bits
        encoded = stage(_encode_tokens(rows, model))
        for round_index in range(exchanges):
            num_learners = max(
                -(-model.train_tokens // (exchanges * learner_tokens)), 1
            )
            round_rows = encoded.filter(f"lot % {exchanges} = {round_index}")
            learner_id = F.expr(f"int(lot div {exchanges} % {num_learners})")
            partitioned = round_rows.repartitionById(
                num_learners, learner_id
            ).sortWithinPartitions("lot")
            texts = partitioned.select("places", "rare_slots")
            _update_weights(
                model, texts, num_learners, learning_rate / math.sqrt(round_index + 1)
            )
    return model, _score_encoded(docs, encoded, model)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``unigram_score`` and ``model_score``.

    The scores are log10 probabilities of the full, untruncated text under smoothed unigram counts
    and under the model, respectively. ``n_known`` is the number of in-vocabulary tokens.

    Null or empty text has only the end-of-text token. Every row is scored independently, including
    duplicates, even if the model had no training data. Other columns, including nulls, pass through
    unless they share a name with an output column. Empty input returns no rows.
    """
    return _score_encoded(docs, _encode_tokens(_wrap_passthrough(docs), model), model)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at query end, for results that are materialised."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def _passthrough_columns(docs: DataFrame) -> list[str]:
    return quoted_columns(docs, without=("text", *_RESULT_COLUMNS))


def _wrap_passthrough(docs: DataFrame, **columns: str) -> DataFrame:
    passthrough = f"struct({comma_join(_passthrough_columns(docs) or [0])})"
    return project(
        blocks.repartition_if_small(docs), "text", passed=passthrough, **columns
    )


def _init_model(
    texts: DataFrame, head_size: int, shape: Shape | Callable[[int], Shape]
) -> LanguageModel:
    """Build the vocabulary, with one slot per token, and return a model with zero weights."""
    partial_counts = blocks.map_batches(
        blocks.repartition_if_small(texts),
        _count_tokens,
        "token string, n bigint, ending int",
    )
    # Counts are already aggregated per block, so skip Spark's pre-shuffle partial aggregation.
    counts = stage(
        aggregate(partial_counts.repartition("token"), ["token", "ending"], n="sum(n)")
    )
    ranked = with_running_total(
        with_columns(counts, whole="0"), "1", ["whole"], ["ending", "n", "token"]
    )
    vocabulary = stage(project(ranked, "token", "ending", "n", slot="preceding"))
    slots, num_tokens, vocab_size = _build_slots(vocabulary)
    head = _most_frequent_tokens(
        vocabulary.filter("octet_length(token) <= 64"), head_size
    )
    head_tokens = head["token"].combine_chunks().cast(pa.large_string())
    lexicon = Lexicon(
        head_tokens, head["slot"].to_numpy(), head["n"].to_numpy(), vocab_size
    )
    shape = shape(num_tokens) if callable(shape) else shape
    maxent = MaxEnt(shape, slots, np.zeros(shape.weight_count, np.float32))
    return LanguageModel(vocabulary, num_tokens, vocab_size, lexicon, maxent)


def _score_encoded(
    docs: DataFrame, encoded: DataFrame, model: LanguageModel
) -> DataFrame:
    total_mass = model.train_tokens + SMOOTHING * (model.distinct_tokens + 1)
    log_counts = "head_logs + coalesce(rare_logs, 0D)"
    return project(
        _with_token_sums(encoded, model),
        *(f"passed.{column}" for column in _passthrough_columns(docs)),
        "sums.n_tokens",
        "sums.n_known",
        unigram_score=f"{log_counts} - sums.n_tokens * {double(math.log10(total_mass))}",
        model_score="sums.log_slots",
    )


def _tokens(block: pa.Array) -> blocks.Words:
    words = blocks.Words.of(pc.ascii_lower(block))
    return blocks.Words(
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        pa.concat_arrays([words.distinct, pa.array([END], words.distinct.type)]),
        words.offsets + np.arange(len(words.offsets)),
    )


def _token_suffixes(tokens: pa.Array) -> np.ndarray:
    """Return the last two bytes of each token as an integer."""
    content, offsets = blocks.to_flat(tokens)
    padded = np.pad(content, (2, 0))
    ends = offsets[1:]
    lengths = np.diff(offsets)
    return (padded[ends] * (lengths > 1)).astype(np.int32) << 8 | padded[ends + 1] * (
        lengths > 0
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens in map(_tokens, blocks.iter_blocks(batch["text"], 2 * _BLOCK_BYTES)):
            columns = {
                "token": tokens.distinct.cast(pa.string()),
                "n": np.bincount(tokens.codes),
            }
            yield pa.record_batch(
                columns | {"ending": _token_suffixes(tokens.distinct)}
            )


def _build_slots(vocabulary: DataFrame) -> tuple[Slots, int, int]:
    """Return the slots (the last is for unknown tokens), total token count and vocabulary size."""
    bucketed = with_columns(vocabulary, band=_COUNT_BAND)
    buckets = aggregate(
        bucketed, ["ending", "band"], size="count(*)", n="sum(n)"
    ).toArrow()
    buckets = buckets.sort_by([("ending", "ascending"), ("band", "ascending")])
    sizes, counts, suffixes = (
        buckets[name].to_numpy() for name in ("size", "n", "ending")
    )
    masses = np.append(counts / sizes, 0) + SMOOTHING
    slots = Slots(np.append(sizes, 1), masses, np.append(suffixes, _UNKNOWN_ENDING))
    return slots, int(counts.sum()), int(sizes.sum())


def _most_frequent_tokens(vocabulary: DataFrame, max_tokens: int) -> pa.Table:
    """Return all tokens above a count threshold, at most ``max_tokens``, most frequent first.

    The threshold comes from a histogram, since a top-k would fetch ``max_tokens`` rows per task.
    """
    bucketed = with_columns(vocabulary, band="int(16 * log2(n))")
    histogram = sorted(bucketed.groupBy("band").count().collect(), reverse=True)
    cutoff = int(
        np.searchsorted(
            np.cumsum([count for _, count in histogram]), max_tokens, "right"
        )
    )
    head = bucketed.filter(
        f"band > {histogram[cutoff].band if cutoff < len(histogram) else -1}"
    )
    return head.toArrow().sort_by([("n", "descending"), ("token", "ascending")])


def _encode_tokens(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with its encoded tokens, ``places`` and ``rare_slots``.

    ``places`` holds each token's 1-based index in the head, or 0 for a rare token whose slot is in
    ``rare_slots``. ``head_logs`` and ``rare_logs`` sum the log10 smoothed counts of each kind.
    """
    lexicon_bc = rows.sparkSession.sparkContext.broadcast(model.lexicon)

    def encode_block(block: pa.Array) -> dict:
        codes, distinct, offsets = _tokens(block)
        head_indices = pc.fill_null(
            pc.index_in(distinct, lexicon_bc.value.head), -1
        ).to_numpy()[codes]
        rare_offsets = blocks.lengths_to_offsets(head_indices < 0)[offsets]
        rare_tokens = distinct.take(codes[head_indices < 0]).cast(pa.string())
        log_counts = np.append(np.log10(lexicon_bc.value.head_counts + SMOOTHING), 0)
        return {
            "head_logs": np.add.reduceat(log_counts[head_indices], offsets[:-1]),
            "places": _encode_varints(head_indices + 1, offsets).cast(pa.binary()),
            "rare": pa.ListArray.from_arrays(
                rare_offsets.astype(np.int32), rare_tokens
            ),
        }

    fields = {"head_logs": "double", "places": "binary", "rare": "array<string>"}
    head_encoded = blocks.with_computed_columns(
        rows, encode_block, fields, block_bytes=_BLOCK_BYTES
    ).drop("text")
    head_encoded = stage(
        with_columns(head_encoded, row="monotonically_increasing_id()")
    )
    rare_tokens = head_encoded.selectExpr("row", "posexplode(rare) AS (pos, token)")
    entry = f"struct(pos, coalesce(slot, {model.lexicon.unknown_slot}L) AS slot)"
    rare_encoded = aggregate(
        rare_tokens.join(model.vocabulary, "token", "left").repartition("row"),
        ["row"],
        rare_slots=f"sort_array(collect_list({entry})).slot",
        rare_logs=f"sum(log10(coalesce(n, 0) + {double(SMOOTHING)}))",
    )
    return head_encoded.drop("rare").join(rare_encoded, "row", "left").drop("row")


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each text's values as varints: 7 bits per byte, low first, plus a continuation bit."""
    sizes = 1 + sum((values >= 1 << shift).view(np.int8) for shift in (7, 14, 21, 28))
    byte_offsets = blocks.lengths_to_offsets(sizes)
    content = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        content[positions] = values.astype(np.uint8) | 128
        remaining = np.flatnonzero(values > 127)
        values, positions = values[remaining] >> 7, positions[remaining] + 1
    content[byte_offsets[1:] - 1] &= 127
    return blocks.from_flat(content, byte_offsets[offsets])


def _decode_varints(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content, byte_offsets = blocks.to_flat(block)
    ends = np.flatnonzero(content < 128)
    values = content[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1)
    for i in range(1, sizes.max()):
        remaining = np.flatnonzero(sizes > i)
        values[remaining] = values[remaining] << 7 | content[ends[remaining] - i] & 127
    return values, np.searchsorted(ends, byte_offsets)


def _iter_slot_blocks(
    encoded_indices: pa.Array, rare_slots: pa.Array, head_slots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the token slots and per-text offsets for each block of encoded texts."""
    row_offset = 0
    for block in blocks.iter_blocks(encoded_indices, _BLOCK_BYTES // 4):
        head_indices, offsets = _decode_varints(block)
        slots = np.append(-1, head_slots)[head_indices]
        slots[slots < 0] = (
            rare_slots[row_offset : row_offset + len(block)].flatten().to_numpy()
        )
        row_offset += len(block)
        yield slots, offsets


def _update_weights(
    model: LanguageModel, texts: DataFrame, num_learners: int, learning_rate: float
) -> None:
    """Train one round on ``num_learners`` partitions of encoded texts, updating weights in place."""
    maxent_template = replace(model.maxent, weights=np.empty(0, np.float32))
    model_bc = texts.sparkSession.sparkContext.broadcast(
        (model.lexicon.head_slots, maxent_template)
    )

    def train_partition(
        batches: Iterator[pa.RecordBatch], weights: np.ndarray
    ) -> np.ndarray:
        head_slots, maxent = model_bc.value
        local_model = replace(maxent, weights=weights)
        update_counts = np.zeros(len(weights))
        for batch in batches:
            for slots, offsets in _iter_slot_blocks(
                batch["places"], batch["rare_slots"], head_slots
            ):
                update_counts += local_model.learn(slots, offsets, learning_rate)
        return update_counts

    weight_matrix = model.maxent.weights.reshape(-1, model.maxent.shape.classes)
    mixing.run_mixing_round(texts, num_learners, train_partition, weight_matrix)
    model_bc.destroy()


def _with_token_sums(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``sums`` struct with each text's token count, known token count and log probability."""
    model_bc = encoded.sparkSession.sparkContext.broadcast(
        (model.lexicon.head_slots, model.maxent)
    )
    unknown_slot = model.lexicon.unknown_slot

    @F.arrow_udf("n_tokens bigint, n_known bigint, log_slots double")
    def compute_sums(encoded_indices: pa.Array, rare_slots: pa.Array) -> pa.Array:
        head_slots, maxent = model_bc.value
        maxent = replace(maxent, weights=blocks.aligned_copy(maxent.weights))
        results = []
        for slots, offsets in _iter_slot_blocks(
            encoded_indices, rare_slots, head_slots
        ):
            terms = {
                "n_tokens": np.ones_like(slots),
                "n_known": np.int64(slots != unknown_slot),
                "log_slots": maxent.log10_probabilities(slots, offsets),
            }
            totals = [
                np.add.reduceat(values, offsets[:-1]) for values in terms.values()
            ]
            results.append(pa.StructArray.from_arrays(totals, list(terms)))
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic, or Catalyst inlines it into every dependent filter and call.
    return encoded.withColumn(
        "sums", compute_sums.asNondeterministic()("places", "rare_slots")
    )
