import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfpulse.frames import with_columns
from shelfpulse.llm import queries
from shelfpulse.llm.sharding import assign_shards, write_shards
from tests.llm.support import make_docs_df, totals
from tests.support import load_table, get_executed_plan, rows_of


def group_values(rows, key_column, value_column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key_column]].append(row[value_column])
    return groups


def assert_shards_complete(rows, data_dir):
    contents = {
        d["doc_id"]: (d["text"] or "").encode()
        for d in load_table(data_dir, "documents")
    }
    actual = sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
    assert actual == [
        (n, len(c) + 1, zlib.crc32(c)) for n, c in sorted(contents.items())
    ]
    for shard, slots in group_values(rows, "shard", "slot").items():
        assert 0 <= shard < 8 and sorted(slots) == list(range(len(slots)))


def reference_tree_shards(points, extents, first_shard, num_shards):
    """Assign each (coordinates, weight) point to a shard using recursive k-d tree splits."""
    if num_shards == 1 or not points:
        return dict.fromkeys(points, first_shard)
    axes = zip(*(coords for coords, _ in points), strict=True)
    widths = [
        (max(axis) - min(axis)) / extent
        for axis, extent in zip(axes, extents, strict=True)
    ]
    points = sorted(points, key=lambda point: point[0][widths.index(max(widths))])
    num_left = num_shards // 2
    split_weight = sum(weight for _, weight in points) * (num_left / num_shards)

    def with_running_total(ordered):
        return zip(ordered, accumulate(weight for _, weight in ordered), strict=True)

    for point, end in with_running_total(points):
        if end - point[1] < split_weight < end:
            others = [other for other in points if other != point]
            points = (
                [point, *others]
                if end - point[1] / 2 < split_weight
                else [*others, point]
            )
    left_points = [
        point
        for point, end in with_running_total(points)
        if end - point[1] / 2 < split_weight
    ]
    right_shards = reference_tree_shards(
        points[len(left_points) :],
        extents,
        first_shard + num_left,
        num_shards - num_left,
    )
    return (
        reference_tree_shards(left_points, extents, first_shard, num_left)
        | right_shards
    )


def test_kd_tree_matches_reference_and_keeps_large_groups_intact(spark):
    rng, rows = random.Random(0), []
    for n in range(400):
        text, coords = f"{n:03}" + "x" * rng.randrange(40), (
            rng.random(),
            rng.gauss(0, 50),
        )
        rows += [
            (len(rows) + copy_index, text, *coords)
            for copy_index in range(1 if n % 80 else 30)
        ]
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, x double, y double"
    )
    assignments = rows_of(assign_shards(docs_df, shards=7, dimensions=["x", "y"]))
    assignments = [row | {"at": (row["x"], row["y"])} for row in assignments]
    weights = totals(assignments, "at", "size")
    shard_sizes = totals(assignments, "shard", "size")
    extents = [max(axis) - min(axis) for axis in zip(*weights, strict=True)]
    expected = reference_tree_shards(list(weights.items()), extents, 0, 7)
    assert all(
        row["shard"] == expected[row["at"], weights[row["at"]]] for row in assignments
    )
    assert max(weights.values()) > 0.3 * shard_sizes.total() / 7
    assert max(shard_sizes.values()) < 1.03 * shard_sizes.total() / 7


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_sample_shards_are_balanced_by_bytes_and_keep_groups_intact(
    spark, sample_dir, scale
):
    sample_dir = Path(sample_dir).with_name(scale)
    result_df = queries.shard_assignment(spark, sample_dir)
    assert "Python" not in get_executed_plan(result_df)
    rows = rows_of(result_df)
    assert_shards_complete(rows, sample_dir)
    assert all(
        len(set(shards)) == 1
        for shards in group_values(rows, "text_crc32", "shard").values()
    )
    shard_sizes = totals(rows, "shard", "size")
    assert len(shard_sizes) == 8 and all(
        abs(8 * s / shard_sizes.total() - 1) < 0.05 for s in shard_sizes.values()
    )


def test_handles_edge_case_and_long_texts(spark, odd_dir):
    assert_shards_complete(rows_of(queries.shard_assignment(spark, odd_dir)), odd_dir)


def test_grid_is_partitioned_into_quadrants_at_target_size(cramped):
    docs_df = make_docs_df(cramped, [f"{n:03}" for n in range(100)])
    grid_df = with_columns(docs_df, x="doc_id div 10", y="doc_id % 10 * 1000")
    rows = rows_of(assign_shards(grid_df, target_bytes=100, dimensions=["x", "y"]))
    assert all(row["shard"] == 2 * (row["x"] >= 5) + (row["y"] >= 5000) for row in rows)


def test_medians_are_weighted_by_bytes_for_any_shard_count(spark):
    texts = ["a" * 29, "b" * 14, "c" * 14, *(f"{n:02}" for n in range(10))]
    rows = rows_of(
        assign_shards(make_docs_df(spark, texts), shards=3, dimensions=["doc_id"])
    )
    ids_by_shard = {
        shard: sorted(ids)
        for shard, ids in group_values(rows, "shard", "doc_id").items()
    }
    assert ids_by_shard == {0: [0], 1: [1, 2], 2: list(range(3, 13))}


def test_splits_hot_key_and_keeps_small_groups_intact(spark, tmp_path):
    rows = [(n, "hot" if n < 600 else f"{n // 3}") for n in range(1200)] + [
        (None, "twice")
    ] * 2
    docs_df = with_columns(
        make_docs_df(spark, rows), body="text", shard="'old'", part="7", at="NULL + 1"
    )
    assignments_df = assign_shards(docs_df, shards=4, dimensions=["at"])
    assignments = rows_of(assignments_df)
    shard_sizes = totals(assignments, "shard", "size")
    shards_by_body = group_values(assignments, "body", "shard")
    assert max(shard_sizes.values()) < 1.08 * shard_sizes.total() / 4
    assert {
        body for body, shards in shards_by_body.items() if len(set(shards)) > 1
    } == {"hot"}
    assert len({(row["shard"], row["slot"]) for row in assignments}) == len(rows)
    assert {row["part"] for row in assignments} == {7}

    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    ids_by_shard = group_values(
        sorted(assignments, key=lambda row: row["slot"]), "shard", "doc_id"
    )
    for shard, ids in ids_by_shard.items():
        (file,) = (tmp_path / f"shards/shard={shard}").glob("*.parquet")
        assert pq.read_table(file)["doc_id"].to_pylist() == ids


def test_empty_corpus_returns_no_assignments(spark, no_documents_dir):
    assert queries.shard_assignment(spark, no_documents_dir).count() == 0
