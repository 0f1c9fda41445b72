"""Find similarity edges within large candidate groups, without a row for every candidate pair.

Pages from one template can all be similar yet below the threshold, so filtering on rare shingles
cannot separate them. Each such group (a ``crowd``) is split into size-bounded blocks. A task gets
the intersection sizes between two blocks by matrix multiplication and returns a spanning forest.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfpulse.frames import aggregate, with_columns, project
from shelfpulse.llm import blocks
from shelfpulse.llm.distributed import skew_join
from shelfpulse.workspace import stage

# Maximum shingles per block, and a fixed per-node overhead that bounds the nodes per block.
BLOCK_SHINGLES, _SHINGLES_PER_NODE = 1 << 20, 512
# For parallelism, a group that would fill only a few blocks is split into this many smaller ones.
_SMALLER_BLOCKS = 16
_SHINGLES_AT_ONCE = 2048
# Small components share blocks. A large one gets its own, which need no comparison with each other.
_SHARED = -1


def find_spanning_edges(members: DataFrame, percent: int) -> DataFrame:
    """Return (``node``, ``other``) edges that give the same components as all of a group's edges.

    ``members`` has each node's ``crowd``, the ``root`` of its current component, ``n_shingles`` and
    its hashed ``shingles``; it is read twice. Each task returns fewer edges than it has nodes.
    """
    weight_expr = f"sum(n_shingles + {_SHINGLES_PER_NODE})"
    components = aggregate(members, ["crowd", "root"], weight=weight_expr)
    target_size = f"greatest(sum(weight), {BLOCK_SHINGLES}) / {_SMALLER_BLOCKS}"
    capacities = aggregate(
        components, ["crowd"], capacity=f"least({target_size}, {BLOCK_SHINGLES})"
    )
    with_owner = skew_join(components, capacities, ["crowd"])
    with_owner = stage(
        with_columns(with_owner, owner=f"if(weight > capacity, root, {_SHARED})")
    )
    part_counts = aggregate(
        with_owner, ["crowd", "owner"], parts="ceil(sum(weight) / max(capacity))"
    )
    root_parts = skew_join(with_owner, part_counts, ["crowd", "owner"]).select(
        "root", "owner", "parts"
    )
    block_expr = "xxhash64(crowd, owner, part)"
    node_blocks = with_columns(
        skew_join(members, root_parts, ["root"]), part="pmod(xxhash64(node), parts)"
    )
    node_blocks = project(node_blocks, "node", "root", "shingles", block=block_expr)

    parts = with_columns(part_counts, part="explode(sequence(0L, parts - 1))")
    block_ids = project(parts, "crowd", "owner", block=block_expr)
    block_pairs = block_ids.join(
        block_ids.toDF("crowd", "other_owner", "other_block"), "crowd"
    )
    block_pairs = project(
        block_pairs.filter(f"owner != other_owner OR owner = {_SHARED}"),
        "block",
        first="least(block, other_block)",
        second="greatest(block, other_block)",
    )

    def find_edges(block_pair: pa.Table) -> pa.Table:
        masks = (
            pc.equal(block_pair["block"], block_pair[side])
            for side in ("first", "second")
        )
        left, right = (np.flatnonzero(mask.to_numpy()) for mask in masks)
        sets = block_pair["shingles"].combine_chunks()
        sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        thresholds = percent * np.add.outer(sizes[left], sizes[right])
        adjacency = (100 + percent) * _intersection_sizes(
            sets, left, right
        ) >= thresholds
        forest = _spanning_forest(
            adjacency, left, right, block_pair["root"].to_numpy().copy()
        )
        return pa.table(
            list(block_pair["node"].to_numpy()[forest].T), ["node", "other"]
        )

    blocks.prepare_workers(members.sparkSession)
    grouped = node_blocks.join(stage(block_pairs), "block").groupBy("first", "second")
    return grouped.applyInArrow(find_edges, "node bigint, other bigint")


def _intersection_sizes(
    sets: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles each ``left`` set shares with each ``right`` set other than itself."""
    codes, distinct = blocks.numbered(sets.flatten())
    set_idx = pc.list_parent_indices(sets).to_numpy()
    is_shared = np.bincount(codes) > 1
    for side in (left, right):
        is_shared &= (
            np.bincount(codes[np.isin(set_idx, side)], minlength=len(distinct)) > 0
        )
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[codes]
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, is_shared.sum(), _SHINGLES_AT_ONCE):
        batch_idx = np.flatnonzero(
            (columns >= start) & (columns < start + _SHINGLES_AT_ONCE)
        )
        incidence = np.zeros(
            (len(sets), min(is_shared.sum() - start, _SHINGLES_AT_ONCE)), np.float32
        )
        incidence[set_idx[batch_idx], columns[batch_idx] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps


def _spanning_forest(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """Greedily select the edges that merge two components, and return them as index pairs."""
    forest = []
    for row in np.flatnonzero(adjacency.any(axis=1)):
        node = left[row]
        neighbours = right[adjacency[row] & (roots[right] != roots[node])]
        merged_roots, first_idx = np.unique(roots[neighbours], return_index=True)
        forest += [(node, neighbour) for neighbour in neighbours[first_idx]]
        roots[np.isin(roots, merged_roots)] = roots[node]
    return np.array(forest, np.int64).reshape(-1, 2)
