"""Cluster near duplicates with MinHash LSH, without enumerating all pairs in a bucket.

1. Each text is sketched map-side. Documents with identical shingle sets collapse into one *node*.
2. In each LSH bucket, members are paired only with a single centre, forming a star graph.
3. Candidate pairs are verified on their full sets, and the edges form connected components.
4. A star misses pairs that are similar to each other but not to its centre. Nodes in buckets that
   still span several components therefore get an exact check for cross-component edges only. Rare
   shingles yield few candidates; hot shingles that would yield many are handled by ``crowds``.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.frames import aggregate, with_columns, project, top_n_per_group
from shelfpulse.functions.sql import comma_join
from shelfpulse.llm import blocks, minhash
from shelfpulse.llm.components import connected_components
from shelfpulse.llm.crowds import find_spanning_edges
from shelfpulse.llm.distributed import stage_with_metrics, salted_join, skew_join
from shelfpulse.sizing import join_group_aggregates
from shelfpulse.workspace import stage

# A shingle averaging more candidates per node than this is hot; ``crowds`` handles its nodes.
_MAX_CANDIDATES = 8


@dataclass(frozen=True)
class SimilarityOptions:
    """Texts match if the Jaccard similarity of their ``words``-word shingles reaches ``percent``.

    A pair with similarity j shares no bucket with probability about (1 - j ** rows) ** bands. With
    the defaults that is 2e-5 at the threshold and 1e-7 at 0.8. There are no false positives.
    """

    words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 5

    def __post_init__(self):
        if (
            min(self.words, self.percent, self.bands, self.rows) < 1
            or self.percent > 100
        ):
            raise ValueError(
                f"{self} needs positive numbers, and a percent of at most 100"
            )

    def reached(self, overlap: str, size: str, other_size: str) -> str:
        """Build a SQL predicate testing if sets sharing ``overlap`` shingles meet the threshold."""
        return f"{100 + self.percent} * {overlap} >= {self.percent} * ({size} + {other_size})"


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``document`` per document.

    ``component_id`` is the smallest id in the connected component, and that document is kept.

    A text shorter than the shingle width has one shingle. A null text, or one without words, has
    none and matches nothing. Texts are never truncated. Null ids sort first. Rows with the same id
    and text share one ``document`` key and get the same result. Other columns are not read, and
    empty input gives empty output.
    """
    sketches = stage(_compute_sketches(docs, similarity))
    unique_sets = top_n_per_group(
        sketches.filter("n_shingles > 0"), ["digest"], ["document"], 1, "place"
    )
    nodes = stage(
        with_columns(unique_sets.drop("place"), node="monotonically_increasing_id()")
    )
    members = stage(_filter_shared_buckets(nodes))
    texts = stage(
        _get_node_texts(nodes.join(members.select("node").distinct(), "node"), docs)
    )

    star_edges = stage(_star_edges(members, similarity))
    roots = connected_components(_confirmed(star_edges, texts, similarity))
    unresolved = texts.join(_filter_unresolved_buckets(members, roots), "node")
    cross_edges = stage(_cross_component_candidates(unresolved, similarity))
    roots = connected_components(
        roots.union(_confirmed(cross_edges, texts, similarity))
    )

    rooted = _with_root(nodes.select("node", "digest", "document"), roots)
    canonical_docs = aggregate(rooted, ["root"], first="min(document)")
    canonical_by_digest = skew_join(rooted, canonical_docs, ["root"]).select(
        "digest", "first"
    )
    labelled = salted_join(
        sketches, canonical_by_digest, ["digest"], "document", "left"
    )
    return project(
        with_columns(labelled, first="coalesce(first, document)"),
        "document.doc_id",
        "n_shingles",
        component_id="first.doc_id",
        kept="document = first",
        document="document",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, unchanged, with one row per document.

    Dropped and repeated documents are identified on narrow rows. As long as there are few of them,
    no other text is shuffled.
    """
    groups = near_duplicate_groups(docs, similarity)
    doc_counts = aggregate(groups, ["document"], kept="bool_and(kept)", rows="count(*)")
    duplicates, metrics = stage_with_metrics(
        doc_counts.filter("NOT kept OR rows > 1"),
        total="count(*)",
        repeated="count_if(kept)",
    )
    join_key = blocks.unique_column_name(docs, "document")
    keyed = docs.withColumn(join_key, blocks.document_key())

    def filter_by_keys(keys_df: DataFrame, how: str, row_count: int) -> DataFrame:
        return join_group_aggregates(
            keyed, keys_df.select("document").toDF(join_key), [join_key], how, row_count
        )

    deduplicated = filter_by_keys(duplicates, "left_anti", metrics["total"])
    if metrics["repeated"]:
        repeated = filter_by_keys(
            duplicates.filter("kept"), "left_semi", metrics["repeated"]
        )
        deduplicated = deduplicated.union(repeated.dropDuplicates([join_key]))
    return deduplicated.drop(join_key)


def _compute_sketches(docs: DataFrame, similarity: SimilarityOptions) -> DataFrame:
    def sketch_block(block: pa.Array) -> dict:
        shingle_sets = minhash.hash_shingles(block, similarity.words)
        signatures = minhash.compute_signatures(
            shingle_sets, similarity.bands * similarity.rows
        )
        return {
            "n_shingles": np.array([len(hashes) for hashes in shingle_sets]),
            "digest": pa.array(
                [hashlib.sha256(hashes).digest()[:16] for hashes in shingle_sets]
            ),
            "buckets": pa.array(
                list(minhash.band_buckets(signatures, similarity.bands))
            ),
        }

    keyed = blocks.repartition_if_small(
        docs.select(blocks.document_key().alias("document"), "text")
    )
    fields = {"n_shingles": "bigint", "digest": "binary", "buckets": "array<bigint>"}
    return blocks.with_computed_columns(keyed, sketch_block, fields).drop("text")


def _filter_shared_buckets(nodes: DataFrame) -> DataFrame:
    members = project(nodes, "node", "n_shingles", bucket="explode(buckets)")
    shared_buckets = aggregate(members, ["bucket"], members="count(*)").filter(
        "members > 1"
    )
    return skew_join(members, shared_buckets, ["bucket"])


def _get_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    keyed = docs.select(blocks.document_key().alias("document"), "text")
    node_keys = nodes.select("document", "node", "n_shingles")
    return (
        join_group_aggregates(keyed, node_keys, ["document"], "inner")
        .drop("document")
        .dropDuplicates(["node"])
    )


def _star_edges(members: DataFrame, similarity: SimilarityOptions) -> DataFrame:
    """Pair each ``node`` with the centre of its bucket, returned as ``other``.

    The centre is the member with the largest total bucket size. As the most representative text
    of a cluster it is the most likely to match, and it is the centre in all its bands, so they
    produce the same edges.
    """
    scored = with_columns(members, company="sum(members) OVER (PARTITION BY node)")
    centres = aggregate(
        scored, ["bucket"], centre="max(struct(company, n_shingles, node))"
    )
    sizes = ("n_shingles", "centre.n_shingles")
    size_filter = similarity.reached(f"least({comma_join(sizes)})", *sizes)
    edges = skew_join(members, centres, ["bucket"]).filter(
        f"node != centre.node AND {size_filter}"
    )
    return project(edges, "node", other="centre.node").distinct()


def _confirmed(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Keep the candidate pairs that meet the threshold, comparing actual shingles, not hashes."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(2)(
            lambda text: minhash.shingles(text, similarity.words)
        )

        def is_match(text: bytes, other_text: bytes) -> bool:
            left = get_shingles(text)
            right = get_shingles(other_text)
            overlap = len(left & right)
            return 100 * overlap >= similarity.percent * (
                len(left) + len(right) - overlap
            )

        for batch in batches:
            text_columns = (
                blocks.as_bytes(batch[name]) for name in ("text", "other_text")
            )
            yield batch.select(["node", "other"]).filter(
                list(map(is_match, *text_columns))
            )

    with_text = candidates.join(texts.select("node", "text"), "node")
    text_pairs = salted_join(
        with_text, project(texts, other="node", other_text="text"), ["other"], "node"
    )
    return blocks.map_batches(text_pairs, verify_pairs, "node bigint, other bigint")


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return with_columns(nodes.join(roots, "node", "left"), root="coalesce(root, node)")


def _filter_unresolved_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for members of buckets with unchecked cross-component pairs."""
    rooted = _with_root(members, roots)
    buckets = aggregate(
        rooted, ["bucket"], is_open="count(*) > 2 AND min(root) < max(root)"
    )
    unresolved = skew_join(rooted, buckets.filter("is_open"), ["bucket"], "left_semi")
    return unresolved.select("node", "root").distinct()


def _cross_component_candidates(
    texts: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Generate enough candidate pairs to merge all components with a match between them.

    Uses the prefix and positional filters of Xiao et al. (2008), which have no false negatives.
    With shingles ordered rarest first, the overlap of two sets is bounded by the suffix length
    (``rest``) at their first common shingle. Boilerplate sorts last, where the suffix is too short
    to produce candidates. Each node is checked against a component's upper bound first, and only
    then against its members.
    """

    def hash_block(block: pa.Array) -> dict:
        shingle_sets = minhash.hash_shingles(block, similarity.words)
        return {
            "shingles": pa.array([hashes.view(np.int64) for hashes in shingle_sets])
        }

    shingle_sets = stage(
        blocks.with_computed_columns(
            texts, hash_block, {"shingles": "array<bigint>"}
        ).drop("text")
    )
    postings = project(
        shingle_sets, "node", "root", size="n_shingles", shingle="explode(shingles)"
    )
    doc_freqs = aggregate(
        postings, ["shingle"], holders="count(*)", spans="min(root) < max(root)"
    )
    ranked = with_columns(
        skew_join(postings, doc_freqs.filter("spans").drop("spans"), ["shingle"]),
        rest="row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle)",
    )
    probes = stage(
        ranked.filter(f"100L * rest >= {similarity.percent} * size").drop("holders")
    )
    in_index_prefix = similarity.reached("bigint(rest)", "size", "size")
    hot_shingles = stage(_find_hot_shingles(probes, in_index_prefix))
    prefix_index = probes.filter(in_index_prefix).join(
        hot_shingles, "shingle", "left_anti"
    )
    pairs = _candidate_pairs(probes, prefix_index, similarity)
    if hot_shingles.isEmpty():
        return pairs
    hub_edges = stage(
        probes.join(hot_shingles, "shingle").select("node", "hub").distinct()
    )
    hot_groups = _with_root(
        hub_edges.select("node").distinct(), connected_components(hub_edges)
    )
    members = stage(shingle_sets.join(hot_groups.toDF("node", "crowd"), "node"))
    return pairs.union(
        stage(find_spanning_edges(members, similarity.percent))
    ).distinct()


def _find_hot_shingles(probes: DataFrame, in_index_prefix: str) -> DataFrame:
    """Find shingles with too many cross-component pairs, each with its smallest node as ``hub``."""
    by_root = aggregate(
        probes,
        ["shingle", "root"],
        asking="double(count(*))",
        offered=f"count_if({in_index_prefix})",
        hub="min(node)",
    )
    avg_candidates = "sum(offered) - sum(asking * offered) / sum(asking)"
    shingles = aggregate(
        by_root, ["shingle"], candidates=avg_candidates, hub="min(hub)"
    )
    return shingles.filter(f"candidates > {_MAX_CANDIDATES}").drop("candidates")


def _candidate_pairs(
    probes: DataFrame, prefix_index: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    others = project(
        prefix_index,
        "shingle",
        other="node",
        other_root="root",
        other_size="size",
        other_rest="rest",
    )
    join_keys = ["shingle", "other_root"]
    bounds = aggregate(
        others, join_keys, other_size="min(other_size)", other_rest="max(other_rest)"
    )
    position_filter = similarity.reached(
        "bigint(least(rest, other_rest))", "size", "other_size"
    )
    can_match = F.expr(
        f"root != other_root AND other_size <= size AND {position_filter}"
    )
    prefiltered = (
        probes.join(bounds, "shingle")
        .filter(can_match)
        .drop("other_size", "other_rest")
    )
    pairs = (
        prefiltered.join(others, join_keys)
        .filter(can_match)
        .filter("other_size < size OR other < node")
    )
    return pairs.select("node", "other").distinct()
