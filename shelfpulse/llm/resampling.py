"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Both corpora are reduced to hashed n-gram counts. A document's weight is its log likelihood ratio
under the two distributions. Gumbel top-k sampling then selects documents in proportion to those
ratios, without replacement. Values are fixed-point thousandths, so sums are order-independent.
Texts are scanned in place twice; only one count vector per corpus is collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfpulse.frames import quoted_columns, with_columns, project, union_sources
from shelfpulse.functions.sql import comma_join, double
from shelfpulse.llm import blocks
from shelfpulse.llm.distributed import stage_with_metrics, tree_sum, with_running_total
from shelfpulse.llm.ngram_table import WordRuns
from shelfpulse.sizing import join_group_aggregates

_FIXED_POINT_SCALE = 1000
_RESULT_COLUMNS = ("n_features", "weight", "score", "rank", "n_words", "document")
# The approximate quantile has a rank error of at most 0.1%; the shortlist margin is ten times that.
_SKETCH_ACCURACY, _SHORTLIST_MARGIN = 1000, 0.01


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Word n-grams of length 1 to ``longest``, including repeats, hashed into ``buckets``."""

    longest: int = 3
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.buckets <= 1 << 24:
            raise ValueError(
                f"{self} needs positive numbers, and at most 2 ** 24 buckets"
            )

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count the n-grams in each hash bucket across all texts."""

        def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            totals = np.zeros(self.buckets)
            for batch in batches:
                for words in map(WordRuns.of, blocks.iter_blocks(batch["text"])):
                    for table, _ in words.tables(self.longest, self.buckets):
                        totals += np.bincount(table.buckets, table.counts, self.buckets)
            return totals

        texts = blocks.repartition_if_small(docs.select("text"))
        return tree_sum(texts, count_partition, self.buckets).astype(np.int64)


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios (``gains``) that each feature contributes to a document's weight."""

    features: HashedNgramFeatures
    gains: np.ndarray


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> ImportanceModel:
    """Fit per-bucket log ratios on both full corpora, with add-one smoothing and rounded down.

    A corpus with no features gets a uniform distribution over the buckets.
    """
    raw_counts, target_counts = (
        features.count(corpus) + 1.0 for corpus in (docs, target)
    )
    ratios = target_counts * raw_counts.sum() / (raw_counts * target_counts.sum())
    log_ratios = [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
    return ImportanceModel(features, np.array(log_ratios, np.int64))


def draw(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Replace ``text`` with ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words``.

    ``score`` is the weight plus deterministic noise derived from ``seed`` and ``doc_id``. Among
    documents with at least ``min_words`` words, the top ``percent`` by score (rounded down) are
    sampled and ranked from 1; the rest have a null ``rank``. ``document`` is the join key used by
    ``select_sampled_documents``.

    Null and empty texts have no features and a weight of 0. Texts are never truncated. Ties go to
    the smaller id. A null id sorts first and gets the same noise as an empty id. Duplicate rows are
    counted and ranked separately. Other columns pass through, nulls included, unless they share an
    output column's name. Empty input gives empty output.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    is_eligible = f"n_words >= {min_words:d}"
    quantile = double(max(1 - percent / 100 - _SHORTLIST_MARGIN, 0))
    scored, metrics = stage_with_metrics(
        with_columns(
            _compute_weights(docs, model),
            score=f"weight + {_gumbel_noise('document.doc_id', seed)}",
        ),
        eligible=f"count_if({is_eligible})",
        bar=f"percentile_approx(if({is_eligible}, score, NULL), {quantile}, {_SKETCH_ACCURACY})",
    )
    is_shortlisted = f"{is_eligible} AND score >= {metrics['bar'] or 0:d}L"
    shortlist = with_columns(
        scored.filter(is_shortlisted), descending="-score", whole="0"
    )
    ranked = with_running_total(shortlist, "1", ["whole"], ["descending", "document"])
    rank = f"if(preceding < {percent * metrics['eligible'] // 100:d}L, preceding + 1L, NULL)"
    combined = union_sources(
        with_columns(ranked, rank=rank), scored.filter(f"NOT ({is_shortlisted})")
    )
    return combined.select("passed.*", *_RESULT_COLUMNS)


def select_sampled_documents(docs: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``draw`` ranked, unchanged and including all duplicates."""
    join_key = blocks.unique_column_name(docs, "document")
    sampled_keys = (
        ranking.filter("rank IS NOT NULL").select("document").distinct().toDF(join_key)
    )
    return join_group_aggregates(
        docs.withColumn(join_key, blocks.document_key()),
        sampled_keys,
        [join_key],
        "left_semi",
    ).drop(join_key)


def _compute_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    features = model.features
    log_ratios = docs.sparkSession.sparkContext.broadcast(model.gains)

    def compute_block_weights(block: pa.Array) -> dict:
        words = WordRuns.of(block)
        counts, weights = np.zeros((2, len(block)), np.int64)
        for table, doc_indices in words.tables(features.longest, features.buckets):
            counts += np.bincount(doc_indices, minlength=len(block))
            np.add.at(
                weights,
                doc_indices,
                log_ratios.value.take(table.buckets.take(table.slots)),
            )
        n_words = np.bincount(words.owners, minlength=len(block))
        return {"n_features": counts, "weight": weights, "n_words": n_words}

    passthrough = f"struct({comma_join(quoted_columns(docs, without=('text', *_RESULT_COLUMNS)))})"
    projected = project(docs, "doc_id", "text", passed=passthrough)
    keyed = blocks.repartition_if_small(
        projected.withColumn("document", blocks.document_key()).drop("doc_id")
    )
    output_types = dict.fromkeys(("n_features", "weight", "n_words"), "bigint")
    return blocks.with_computed_columns(
        keyed, compute_block_weights, output_types
    ).drop("text")


def _gumbel_noise(doc_id: str, seed: int) -> str:
    """Return SQL for Gumbel noise in thousandths, from the first 32 bits of ``sha256(seed:id)``."""
    digest = f"sha2(concat('{seed:d}:', coalesce(string({doc_id}), '')), 256)"
    uniform = f"(bigint(conv(left({digest}, 8), 16, 10)) + 0.5D) / {double(1 << 32)}"
    return f"floor({double(-_FIXED_POINT_SCALE)} * ln(-ln({uniform})))"
