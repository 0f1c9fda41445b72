import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from shelfpulse.frames import with_columns
from shelfpulse.llm import crowds, minhash, near_dedup, queries
from shelfpulse.llm.components import connected_components
from shelfpulse.llm.near_dedup import (
    SimilarityOptions,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import collect_by_id, make_docs_df, reference_near_dedup, prose
from tests.support import assert_same_rows, load_table, get_executed_plan, rows_of


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_minhash_estimates_jaccard_similarity_across_set_sizes(size):
    hash_sets = np.random.default_rng(size).integers(
        0, 2**64, (200, size), dtype=np.uint64
    )
    signatures = minhash.compute_signatures(list(hash_sets), 200)
    assert all(
        set(row) <= set(hashes)
        for row, hashes in zip(signatures, hash_sets, strict=True)
    )
    subset_signatures = minhash.compute_signatures(list(hash_sets[:, size // 4 :]), 200)
    assert (signatures == subset_signatures).mean() == pytest.approx(0.75, abs=0.015)


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(100, 140), 40)
    edges = [*pairwise(chain), *((99, n) for n in range(50, 90)), (7, 7), (99, 50)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    expected = [(n, 50) for n in (*range(51, 90), 99)] + [
        (n, 100) for n in range(101, 140)
    ]
    assert sorted(map(tuple, components_df.collect())) == expected


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "no_documents_dir"])
def test_duplicate_groups_match_all_pairs_reference(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    texts = {doc["doc_id"]: doc["text"] for doc in load_table(data_dir, "documents")}
    assert_same_rows(
        rows_of(queries.near_dedup(spark, data_dir)), reference_near_dedup(texts)
    )


def test_threshold_boundaries_transitive_matches_and_oversized_buckets(cramped):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(400)]
    texts = [" ".join(words[:n]) for n in (44, 34)] + [
        " ".join(words[50:n]) for n in (95, 84)
    ]
    texts += [" ".join(words[n : n + 74]) for n in range(100, 300, 10)]
    shared_prefix = prose(1, 60)
    template = prose(2, 150).split()
    texts += [
        f"{shared_prefix} {prose(100 + n, rng.randint(4, 60))}" for n in range(150)
    ]
    for n in range(150):
        edits = rng.sample(range(150), rng.randint(2, 6))
        texts.append(
            " ".join(
                f"edit{n}" if pos in edits else word
                for pos, word in enumerate(template)
            )
        )
    groups_df = near_duplicate_groups(make_docs_df(cramped, texts)).drop("document")
    expected = reference_near_dedup(dict(enumerate(texts)))
    assert [row["component_id"] for row in expected[:4]] == [0, 0, 2, 3]
    assert_same_rows(rows_of(groups_df), expected)


@pytest.mark.parametrize(
    "count, block_shingles",
    [(250, 20_000), *((count, crowds.BLOCK_SHINGLES) for count in (500, 1000, 2000))],
)
def test_templated_pages_avoid_quadratic_candidate_pairs(
    spark, monkeypatch, count, block_shingles
):
    # Most pairs are just below the similarity threshold. Every tenth page has a near-duplicate,
    # and a fifth are similar enough to the template to form one large component.
    rng = random.Random(count)
    texts = []
    candidate_counts = []
    for n in range(count):
        edits = rng.sample(range(200), 1 if n % 5 == 4 else 7)
        page = " ".join(f"edit{n}" if pos in edits else f"w{pos}" for pos in range(200))
        texts.append(f"{texts[-1]} twin" if n % 10 == 1 else page)
    original_confirmed = near_dedup._confirmed

    def confirmed_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_confirmed(candidates, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    monkeypatch.setattr(crowds, "BLOCK_SHINGLES", block_shingles)
    groups_df = near_duplicate_groups(make_docs_df(spark, texts)).drop("document")
    assert_same_rows(rows_of(groups_df), reference_near_dedup(dict(enumerate(texts))))
    num_star_pairs, num_cross_component_pairs = candidate_counts
    assert num_star_pairs < 20 * count and 0 < num_cross_component_pairs < 3 * count


def test_links_similar_members_that_do_not_match_bucket_representative(spark):
    # With one bin, the texts share their only bucket if the minimum hash comes from a shared word.
    common = " ".join(f"c{n}" for n in range(2000))
    extra = " ".join(f"e{n}" for n in range(60))
    docs = make_docs_df(spark, [common, f"{common} {extra} x", f"{common} {extra} y"])
    groups = collect_by_id(
        near_duplicate_groups(
            docs, SimilarityOptions(words=1, percent=99, bands=1, rows=1)
        )
    )
    assert [groups[n]["component_id"] for n in range(3)] == [0, 1, 1]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (None, prose(1)),
        (1, prose(1) + " x"),
        (2, prose(2)),
        (2, prose(2)),
        (2, prose(3)),
    ]
    docs = with_columns(
        make_docs_df(spark, [*rows, (3, None), (4, None)]), document="1", kept="false"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(None, prose(1)), (2, prose(2)), (2, prose(3)), (3, None), (4, None)]
    assert Counter(tuple(row[:2]) for row in deduped_df.collect()) == Counter(expected)


def test_dropping_few_duplicates_does_not_shuffle_text(cramped):
    deduped_df = drop_near_duplicates(
        make_docs_df(cramped, [*map(prose, range(60)), prose(7) + " x"])
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(deduped_df)
    assert sorted(collect_by_id(deduped_df)) == list(range(60))
