"""Build a generalised suffix array, LCP array and LCP intervals using only DataFrame operations.

The input has one row per ``sequence`` (a unique numeric ID) with its ``symbols``: uniformly
distributed byte strings, such as digests. A suffix's rank is the number of smaller suffixes, so
equal suffixes share a rank, and resolved ranks stay valid while others are still being refined.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfpulse.frames import (
    aggregate,
    with_columns,
    with_columns_once,
    observe_metrics,
    project,
    union_sources,
)
from shelfpulse.functions.sql import comma_join
from shelfpulse.llm.distributed import with_preceding_aggregate
from shelfpulse.workspace import make_unique_path, stage

# Prune fully resolved sequences whenever the unresolved suffix count shrinks by this factor.
_THINNING = 4
# Number of positions per shuffle key, so that a long sequence is spread across many tasks.
_PIECE_LENGTH = 32


def sort_suffixes(sequences: DataFrame) -> tuple[DataFrame, int]:
    """Rank all suffixes by prefix doubling (Manber and Myers) and return them with their count.

    The output has ``sequence``, ``pos``, ``length``, ``rank`` and ``shared``. A suffix's common
    prefix with the next smaller suffix has at least ``shared`` symbols and fewer than twice that.

    Suffixes whose first ``depth`` symbols match are ordered by the rank of the suffix ``depth``
    positions ahead. This doubles the depth, so the number of passes is logarithmic in the length of
    the longest repeat. A suffix is resolved once it is unique or exhausted, and fully resolved
    sequences are pruned from the rank lookup. The extra passes required by one long repeat
    therefore do not shuffle the whole corpus.
    """
    spark, pass_paths, lookup_paths = sequences.sparkSession, [], []

    def stage_pass(ranked_df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        unresolved_count = "count_if(is_open AND length > depth)"
        observed_df, observation = observe_metrics(
            ranked_df, rows="count(*)", unsettled=unresolved_count
        )
        pass_paths.append(make_unique_path(spark, "suffixes"))
        lookup_paths.append(pass_paths[-1])
        return stage(observed_df, pass_paths[-1]).filter("is_open"), observation.get

    def read_resolved(paths: Sequence[str]) -> DataFrame:
        return (
            spark.read.schema(unresolved_df.schema)
            .parquet(*paths)
            .filter("NOT is_open")
        )

    symbols = sequences.selectExpr(
        "sequence", "size(symbols) AS size", "posexplode(symbols)"
    )
    # Keep depth in a column rather than a literal so that all passes reuse the generated code.
    keyed_df = with_columns(
        symbols, length="size - pos", depth="0", rank="0L", shared="0", next="col"
    )
    unresolved_df, counts = stage_pass(
        _refine_ranks(keyed_df, "substring(hex(next), 1, 3)")
    )
    suffix_count = count_at_last_prune = counts["rows"]
    while counts["unsettled"]:
        if _THINNING * counts["unsettled"] <= count_at_last_prune:
            lookahead_df = _lookahead_suffixes(
                unresolved_df, read_resolved(lookup_paths)
            )
            lookup_paths, count_at_last_prune = [
                make_unique_path(spark, "suffixes")
            ], counts["unsettled"]
            stage(lookahead_df, lookup_paths[0])
        ranked_df = read_resolved(lookup_paths).union(unresolved_df)
        rank_lookup = project(ranked_df, "sequence", ahead="pos", next="rank + 1")
        keyed_df = with_columns(unresolved_df, ahead="pos + depth").join(
            rank_lookup, ["sequence", "ahead"], "left"
        )
        unresolved_df, counts = stage_pass(
            _refine_ranks(
                keyed_df.fillna({"next": 0}), _rank_slice("next", suffix_count)
            )
        )
    suffixes = read_resolved(pass_paths).union(unresolved_df)
    return suffixes.select("sequence", "pos", "length", "rank", "shared"), suffix_count


def _lookahead_suffixes(unresolved_df: DataFrame, resolved_df: DataFrame) -> DataFrame:
    """Return resolved suffixes in the sequence chunks that unresolved suffixes may still need."""
    chunk_range = f"sequence(min(pos + depth) div {_PIECE_LENGTH}, max(pos + length) div {_PIECE_LENGTH})"
    chunks_by_sequence = aggregate(unresolved_df, ["sequence"], pieces=chunk_range)
    required_chunks = project(chunks_by_sequence, "sequence", piece="explode(pieces)")
    chunked_df = with_columns(resolved_df, piece=f"pos div {_PIECE_LENGTH}")
    return chunked_df.join(required_chunks, ["sequence", "piece"], "left_semi").drop(
        "piece"
    )


def _rank_slice(rank: str, suffix_count: int) -> str:
    """Return SQL that buckets ranks below ``suffix_count`` into about sqrt(suffix_count) slices."""
    return f"{rank} div {math.isqrt(suffix_count) + 1}"


def _refine_ranks(keyed_df: DataFrame, slice_expr: str) -> DataFrame:
    """Use ``next`` to break rank ties between suffixes whose first ``depth`` symbols match."""
    buckets = with_columns(
        aggregate(keyed_df, ["rank", "next"], ties="count(*)"), slice=slice_expr
    )
    bucket_offsets = with_preceding_aggregate(
        buckets, "sum", "ties", ["rank"], ["next"]
    )
    next_depth = "greatest(2 * depth, 1)"
    return project(
        keyed_df.join(bucket_offsets, ["rank", "next"]),
        "sequence",
        "pos",
        "length",
        rank="rank + preceding",
        shared="if(preceding > 0, depth, shared)",
        is_open=f"ties > 1 AND length >= {next_depth}",
        depth=next_depth,
    )


def lcp_array(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return each distinct suffix's ``rank``, ``length`` and ``lcp`` with its predecessor.

    If two suffixes are adjacent in the array and remain so when both advance one position, both
    matches end at the same symbol. Symbols are compared only for the last pair in such a chain,
    which avoids rescanning a long repeat for each of its suffixes.
    """
    distinct_suffixes = aggregate(
        suffixes,
        ["rank", "length", "shared"],
        ties="count(*)",
        one="min(struct(sequence, pos))",
    )
    entries = stage(
        distinct_suffixes.select("rank", "length", "shared", "ties", "one.*")
    )
    predecessors = project(
        entries, rank="rank + ties", other="sequence", other_pos="pos"
    )
    reverse_window = "OVER (PARTITION BY sequence ORDER BY pos DESC)"
    diagonal = "array(pos + {0}, other, other_pos + {0})"
    pairs = with_columns(
        entries.filter("shared > 0").join(predecessors, "rank"),
        goes_on=f"lag({diagonal.format(0)}) {reverse_window} <=> {diagonal.format(1)}",
    )
    for join_key, start, side in (
        ("sequence", "pos", "own"),
        ("other", "other_pos", "others"),
    ):
        joined_df = pairs.join(
            project(sequences, "symbols", **{join_key: "sequence"}), join_key
        )
        symbols_to_compare = (
            f"if(goes_on, NULL, slice(symbols, {start} + shared + 1, shared))"
        )
        # Slice as part of the join to avoid copying the whole sequence into every suffix row.
        pairs = with_columns_once(joined_df, **{side: symbols_to_compare}).drop(
            "symbols"
        )
    match_flags = "zip_with(own, others, (a, b) -> a <=> b)"
    match_ends = project(
        pairs,
        "rank",
        "length",
        "sequence",
        "pos",
        match_end=f"pos + shared + array_position(array_append({match_flags}, false), false) - 1",
    )
    return union_sources(
        project(
            match_ends,
            "rank",
            "length",
            lcp=f"int(last(match_end, true) {reverse_window} - pos)",
        ),
        project(entries.filter("shared = 0"), "rank", "length", lcp="0"),
    )


def lcp_intervals(
    lcps: DataFrame, suffix_count: int, depths: Sequence[int]
) -> DataFrame:
    """For each depth, find the maximal intervals whose suffixes share a prefix of that length.

    Returns ``depth``, ``rank``, ``first_rank`` (of the interval) and ``common``, whose minimum over
    an interval is the length of the longest common prefix of all its suffixes.
    """
    entries = project(stage(lcps), "*", depth=f"explode(array({comma_join(depths)}))")
    entries = with_columns(
        entries.filter("length >= depth"),
        opening="if(lcp < depth, rank, NULL)",
        slice=_rank_slice("rank", suffix_count),
    )
    return project(
        with_preceding_aggregate(entries, "max", "opening", ["depth"], ["rank"]),
        "depth",
        "rank",
        first_rank="coalesce(opening, preceding)",
        common="if(opening IS NULL, lcp, length)",
    )
