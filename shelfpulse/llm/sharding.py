"""Partition a corpus into shards of similar byte size using a k-d tree over its metadata.

Documents with similar language, source and length are co-located. All nodes in a level are split
at once, at exact weighted medians computed from a distributed running total. Only narrow rows are
shuffled, the tree is never collected to the driver, and no Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.frames import aggregate, quoted_columns, with_columns, project
from shelfpulse.functions.sql import case_when, comma_join, double
from shelfpulse.llm.blocks import document_key, unique_column_name
from shelfpulse.llm.distributed import stage_with_metrics, skew_join, with_running_total
from shelfpulse.sizing import join_group_aggregates
from shelfpulse.workspace import stage

# Categorical values have no distance metric, so they are hashed; splits fall between categories.
DIMENSIONS = ("xxhash64(lang)", "xxhash64(source)", "log1p(n_chars)")
_RESULT_COLUMNS = ("document", "size", "shard", "slot")
_UNIT_KEYS = ("text_hash", "part")
_NODE_KEYS = ("shard", "leaves")
# Groups larger than a shard are split into parts of about this fraction of the shard size.
_PART_SHARE = 0.05


def assign_shards(
    docs: DataFrame,
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Rows are weighted by ``size``, the UTF-8 byte length of the text plus 1. Nodes are split until
    each leaf holds about ``target_bytes``, or the total size divided by ``shards`` if given. A node
    with an odd number of leaves is split in proportion to the leaves on each side. ``dimensions``
    are numeric SQL expressions; each node is split on the one with the widest range relative to
    the whole corpus.

    Identical texts go to the same shard unless their combined size exceeds one shard. A group that
    straddles a median goes to one side, and its neighbours move to the other to rebalance. Slots
    are ordered by ``doc_id``. Returns ``size``, ``shard``, ``slot``, the ``document`` key required
    by ``write_shards``, and all other input columns except ``text``.

    Null text is sized as empty text, and null coordinates default to 0. Ties are broken by text
    hash. Duplicate rows and rows with null IDs each get their own slot. Texts are never split, so
    a very long one can leave other shards empty. Input columns named like an output column are
    overwritten. Empty input produces empty output.
    """
    if min(target_bytes, 1 if shards is None else shards, len(dimensions)) < 1:
        raise ValueError(
            "sharding needs a positive target, shard count and number of dimensions"
        )
    passthrough_columns = quoted_columns(docs, without=("text", *_RESULT_COLUMNS))
    coordinates = comma_join(
        f"nanvl(coalesce(double({axis}), 0), 0)" for axis in dimensions
    )
    rows, totals = stage_with_metrics(
        docs.select(
            F.expr(f"struct({comma_join(passthrough_columns)}) AS passed"),
            document_key().alias("document"),
            F.expr("coalesce(octet_length(text), 0) + 1L AS size"),
            F.expr(f"array({coordinates}) AS at"),
        ),
        bytes="coalesce(sum(size), 0)",
        **{
            f"extent_{i}": f"max(at[{i}]) - min(at[{i}])"
            for i in range(len(dimensions))
        },
    )
    shards = shards or max(-(-totals["bytes"] // target_bytes), 1)
    extents = [totals[f"extent_{i}"] or 1 for i in range(len(dimensions))]
    rows = stage(_split_oversized_groups(rows, max(totals["bytes"] / shards, 1)))
    units = aggregate(rows, _UNIT_KEYS, at="min(at)", weight="sum(size)")
    units = stage(with_columns(units, shard="0", leaves=str(shards)))
    for level in range((shards - 1).bit_length()):
        units = stage(_bisect_nodes(units, extents, 1 << level))
    assigned_df = rows.drop("at").join(
        units.select(*_UNIT_KEYS, "shard"), list(_UNIT_KEYS)
    )
    # The row ID breaks ties, so even exact duplicate rows are spread out.
    numbered_df = with_running_total(assigned_df, "1", ["shard"], ["document", "row"])
    return project(
        numbered_df, "passed.*", "document", "size", "shard", slot="preceding"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the documents to a new directory as one Parquet file per shard, sorted by ID."""
    join_key = unique_column_name(docs, "document")
    shard_lookup = aggregate(assignment, ["document"], shard="min(shard)").toDF(
        join_key, "shard"
    )
    assigned_df = docs.drop("shard").join(
        shard_lookup, document_key() == F.col(join_key)
    )
    sorted_df = assigned_df.repartition("shard").sortWithinPartitions("shard", join_key)
    sorted_df.drop(join_key).write.partitionBy("shard").parquet(path)


def _split_oversized_groups(rows: DataFrame, shard_bytes: float) -> DataFrame:
    """Salt groups of identical texts that exceed the shard size to split them into parts."""
    rows = with_columns(rows, text_hash="document.text_hash")
    groups = aggregate(rows, ["text_hash"], bytes="sum(size)")
    part_count = f"ceil(bytes / {double(_PART_SHARE * shard_bytes)})"
    oversized_groups = project(
        groups.filter(f"bytes > {double(shard_bytes)}"), "text_hash", parts=part_count
    )
    return with_columns(
        skew_join(rows, oversized_groups, ["text_hash"], "left"),
        part="pmod(xxhash64(document), coalesce(parts, 1))",
        row="monotonically_increasing_id()",
    ).drop("parts")


def _bisect_nodes(
    units: DataFrame, extents: Sequence[float], node_count: int
) -> DataFrame:
    """Split every node in two. Nodes are keyed by their first shard and leaf count."""
    widths = (
        f"(max(at[{i}]) - min(at[{i}])) / {double(extent)}"
        for i, extent in enumerate(extents)
    )
    nodes = aggregate(
        units, _NODE_KEYS, total="sum(weight)", widths=f"array({comma_join(widths)})"
    )
    nodes = project(
        nodes,
        *_NODE_KEYS,
        "total",
        axis="int(array_position(widths, array_max(widths)))",
    )
    projected_df = with_columns(
        join_group_aggregates(units, nodes, _NODE_KEYS, count=node_count),
        place="element_at(at, axis)",
    )
    cumulative_df = with_running_total(
        projected_df, "weight", ["shard"], ["place", *_UNIT_KEYS]
    )
    lower_leaves = "int(leaves div 2)"
    median = f"total * ({lower_leaves} / leaves)"
    straddling_units = project(
        cumulative_df.filter(f"preceding < {median} AND {median} < preceding + weight"),
        *_NODE_KEYS,
        across_at="preceding",
        across_weight="weight",
        goes_lower=f"preceding + weight / 2 < {median}",
    )
    shift = case_when(
        ("goes_lower AND preceding < across_at", "across_weight"),
        ("NOT goes_lower AND preceding > across_at", "-across_weight"),
        otherwise="0",
    )
    is_lower = f"preceding + {shift} + weight / 2 < {median}"
    return project(
        join_group_aggregates(
            cumulative_df, straddling_units, _NODE_KEYS, count=node_count
        ),
        *_UNIT_KEYS,
        "at",
        "weight",
        shard=f"if({is_lower}, shard, shard + {lower_leaves})",
        leaves=f"if({is_lower}, {lower_leaves}, leaves - {lower_leaves})",
    )
