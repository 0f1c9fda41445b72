"""Exact hard negative mining over labelled embeddings, for contrastive training.

A hard negative has a different label from its anchor and scores almost as high as a positive, but
not so high that it is likely mislabelled. Anchors and index rows are partitioned into bounded-size
blocks, and each task searches one pair of blocks (see ``angular``). Labels and vectors are never
shuffle keys, so frequent values cause no skew, and each task emits only its top matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfpulse.frames import aggregate, with_columns, project, top_n_per_group
from shelfpulse.llm import angular, blocks
from shelfpulse.llm.distributed import stage_with_metrics
from shelfpulse.workspace import stage

_MATCH_FIELDS = ("anchor", "window", "vec_id", "score")
_MATCHES = pa.schema(dict.fromkeys(_MATCH_FIELDS, pa.int64()))


@dataclass(frozen=True)
class AngularIndex:
    """Materialised table of ``size`` valid rows with their quantised vectors, norms and angles.

    Each task holds about ``block_bytes`` of index rows and the same amount of anchors. The block
    size does not affect results.
    """

    rows: DataFrame
    size: int
    row_bytes: int
    block_bytes: int

    def blocks_for(self, count: int) -> int:
        return max(-(-count * self.row_bytes // self.block_bytes), 1)


def build_index(
    embeddings: DataFrame,
    scale: int = 256,
    references: int = 16,
    sample_size: int = 2048,
    block_bytes: int = 16 << 20,
) -> AngularIndex:
    """Build an index from the ``vec_id``, ``embedding`` and integer ``label`` columns.

    Each component x is quantised to floor(``scale`` * x). The ``references`` directions are fitted
    on at most ``sample_size`` rows; they affect pruning efficiency but never the results.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Short
    or empty vectors are zero-padded. Other columns are not read. Raises ``ValueError`` if a
    vector's norm is large enough for its scores to overflow 64 bits.
    """
    if min(scale, references, sample_size, block_bytes) < 1:
        raise ValueError(
            "an index needs a positive scale, sample, block and number of references"
        )
    is_finite = "forall(embedding, _x -> abs(_x) < double('inf'))"
    valid_rows = project(
        embeddings,
        vec_id="bigint(vec_id)",
        label="bigint(label)",
        embedding="CAST(embedding AS ARRAY<DOUBLE>)",
    ).filter(f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}")
    score_bound = f"aggregate(embedding, 0D, (_sum, _x) -> _sum + pow({scale:d} * abs(_x) + 1, 2))"
    num_rows, dim, max_score_bound = aggregate(
        valid_rows,
        [],
        size="count(*)",
        width="greatest(max(size(embedding)), 1)",
        largest=f"coalesce(max({score_bound}), 0D)",
    ).first()
    if max_score_bound >= angular.SCORE_LIMIT:
        raise ValueError(
            f"at a scale of {scale}, the scores of some vectors exceed 64 bits"
        )

    def quantise(vectors: pa.Array) -> np.ndarray:
        return np.floor(scale * angular.as_matrix(vectors, dim))

    sampled_rows = valid_rows.filter(
        f"pmod(xxhash64(vec_id), {max(num_rows // sample_size, 1)}L) = 0"
    )
    sample = sampled_rows.select("embedding").limit(sample_size).toArrow()["embedding"]
    directions = angular.fit_reference_directions(
        quantise(sample.combine_chunks()), references
    )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = angular.build_index_columns(
                quantise(batch["embedding"]), directions
            )
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "label": batch["label"]} | columns
            )

    schema = f"vec_id bigint, label bigint, {angular.STORED_FIELDS}"
    rows = with_columns(
        blocks.map_batches(valid_rows, index_batches, schema),
        row="monotonically_increasing_id()",
    )
    return AngularIndex(
        stage(rows), num_rows, 4 * (dim + len(directions)) + 32, block_bytes
    )


def mine_hard_negatives(
    index: AngularIndex,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Mine triplets for rows whose ``vec_id`` and ``label`` match the SQL predicate ``is_anchor``.

    Rows are scored by inner product with the anchor. An anchor's ``positives`` are the top-scoring
    rows with the same label and a different id. For each positive, the top ``negatives`` are chosen
    from rows with a different label that score within ``window``, an inclusive range in percent of
    the positive's score. Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Ties are broken by smallest id. A positive scoring below 0 has an empty window. If fewer rows
    qualify than requested, all are returned; an anchor with no positives or an empty index yields
    no rows. Duplicate rows count separately, both as anchors and as matches.
    """
    if min(positives, negatives) < 1 or not 0 <= window[0] <= window[1] <= 100:
        raise ValueError(
            "mining needs positive counts, and a window between 0 and 100 percent"
        )
    anchors, metrics = stage_with_metrics(index.rows.filter(is_anchor), size="count(*)")
    num_anchor_blocks = index.blocks_for(metrics["size"])
    limit = angular.SCORE_LIMIT
    unbounded_anchors = with_columns(
        anchors, lows=f"array({-limit}L)", highs=f"array({limit}L)"
    )
    positive_pairs = stage(
        project(
            _search(
                index,
                unbounded_anchors,
                num_anchor_blocks,
                same_label=True,
                count=positives,
            ),
            "anchor",
            window="rank - 1L",
            positive_id="vec_id",
            positive_score="score",
        )
    )
    bounded_anchors = anchors.join(
        _build_score_windows(positive_pairs, positives, *window), "row"
    )
    negative_matches = _search(
        index, bounded_anchors, num_anchor_blocks, same_label=False, count=negatives
    )
    pairs_with_ids = positive_pairs.join(
        project(anchors, anchor="row", anchor_id="vec_id"), "anchor"
    )
    return project(
        negative_matches.join(pairs_with_ids, ["anchor", "window"]),
        "anchor_id",
        "positive_id",
        "rank",
        negative_id="vec_id",
        positive_score="positive_score",
        negative_score="score",
    )


def _build_score_windows(
    pairs: DataFrame, count: int, low_pct: int, high_pct: int
) -> DataFrame:
    """Return integer bounds for ``count`` score windows per anchor ``row``; unused ones are empty."""
    scores = "sort_array(collect_list(struct(window, positive_score))).positive_score"

    def build_bounds(rounding: str, percent: int, default: int) -> str:
        scaled_score = (
            f"CAST(get({scores}, _n) AS DECIMAL(19, 0)) * {percent:d} * 0.01BD"
        )
        bound = f"coalesce(bigint({rounding}({scaled_score})), {default}L)"
        return f"transform(sequence(0, {count - 1:d}), _n -> {bound})"

    windows = aggregate(
        pairs,
        ["anchor"],
        lows=build_bounds("ceil", low_pct, 1),
        highs=build_bounds("floor", high_pct, 0),
    )
    return windows.withColumnRenamed("anchor", "row")


def _search(
    index: AngularIndex,
    anchors: DataFrame,
    num_anchor_blocks: int,
    same_label: bool,
    count: int,
) -> DataFrame:
    """Return the top ``count`` matches per anchor and score window, with their ``rank``."""

    def search_block_pair(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not (queries.num_rows and candidates.num_rows):
            return _MATCHES.empty_table()
        lows, highs = (
            np.stack(queries[column].to_numpy()) for column in ("lows", "highs")
        )
        query_vecs = angular.Vectors.of(queries)
        candidate_vecs = angular.Vectors.of(candidates)
        matches = angular.top_k_in_windows(
            query_vecs, lows, highs, candidate_vecs, same_label, count
        )
        matches[:, 0] = queries["row"].to_numpy()[matches[:, 0]]
        return pa.table(list(matches.T), schema=_MATCHES)

    def hash_to_block(num_blocks: int) -> str:
        return f"int(pmod(xxhash64(row), {num_blocks}))"

    def explode_blocks(num_blocks: int) -> str:
        return f"explode(sequence(0, {num_blocks - 1}))"

    spark = anchors.sparkSession
    block_keys = ("anchor_block", "row_block")
    blocks.prepare_workers(spark)
    # Each row block emits its own top matches, so split only as far as parallelism requires.
    target_tasks = 2 * spark.sparkContext.defaultParallelism
    num_row_blocks = max(
        index.blocks_for(index.size), -(-target_tasks // num_anchor_blocks)
    )
    sides = (
        with_columns(
            anchors,
            anchor_block=hash_to_block(num_anchor_blocks),
            row_block=explode_blocks(num_row_blocks),
        ),
        with_columns(
            index.rows,
            anchor_block=explode_blocks(num_anchor_blocks),
            row_block=hash_to_block(num_row_blocks),
        ),
    )
    # Byte size doesn't reflect a block pair's compute cost, so AQE must not coalesce partitions.
    num_partitions = num_anchor_blocks * num_row_blocks
    queries, candidates = (
        side.repartition(num_partitions, *block_keys).groupBy(*block_keys)
        for side in sides
    )
    schema = ", ".join(f"{name} bigint" for name in _MATCH_FIELDS)
    matches = queries.cogroup(candidates).applyInArrow(search_block_pair, schema)
    return top_n_per_group(
        matches, ("anchor", "window"), ("score DESC", "vec_id"), count, "rank"
    )
