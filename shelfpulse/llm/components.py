"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from shelfpulse.frames import aggregate, project, stack
from shelfpulse.llm.distributed import skew_join
from shelfpulse.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two numeric columns. Neighbours are never collected into a list, so node degree
    is unlimited. Converges in O(log^2 n) iterations for a component of n nodes.
    """
    ordered = project(edges.toDF("a", "b"), node="greatest(a, b)", other="least(a, b)")
    edges = stage(ordered.filter("node != other").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_stars(_large_stars(edges)))
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = (
        {"node": "node", "other": "other"},
        {"node": "other", "other": "node"},
    )
    return stack(edges, [], directions)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    node_stats = aggregate(
        _symmetrize_edges(edges), ["node"], least="min(other)", degree="count(*)"
    )
    return node_stats.filter("least < node AND degree > 1").count() == 0


def _large_stars(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _symmetrize_edges(edges)
    min_nodes = aggregate(neighbours, ["node"], least="min(least(other, node))")
    joined = skew_join(neighbours.filter("other > node"), min_nodes, ["node"])
    return project(joined, node="other", other="least")


def _small_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_nodes = aggregate(edges, ["node"], least="min(other)")
    joined = skew_join(edges, min_nodes, ["node"])
    return project(
        joined, node="if(other = least, node, other)", other="least"
    ).distinct()
