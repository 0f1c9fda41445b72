import os.path
import random

import pytest

from shelfpulse.frames import with_columns
from shelfpulse.llm import queries
from shelfpulse.llm.line_dedup import remove_repeated_lines
from shelfpulse.llm.suffix_array import lcp_array, sort_suffixes
from shelfpulse.workspace import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    reference_line_dedup,
)
from tests.support import get_executed_plan, rows_of

LONG_LINE = "a single line that is long enough to count on its own"


@pytest.mark.parametrize("finishing_early", [0, 600])
def test_suffix_ranks_and_lcp_match_naive_sort(spark, finishing_early):
    rng = random.Random(1)
    strings = ["banana", "banana", "a" * 21, "ab" * 9 + "c", "z"]
    strings += ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(20)]
    strings += [
        "".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(finishing_early)
    ]
    rows = [
        (n, [letter.encode() for letter in string]) for n, string in enumerate(strings)
    ]
    sequences = stage(
        spark.createDataFrame(rows, "sequence bigint, symbols array<binary>")
    )
    sorted_suffixes = sorted(
        string[pos:] for string in strings for pos in range(len(string))
    )

    suffixes, num_suffixes = sort_suffixes(sequences)
    assert num_suffixes == len(sorted_suffixes) == suffixes.count()
    assert all(
        sorted_suffixes.index(strings[s.sequence][s.pos :]) == s.rank
        for s in suffixes.collect()
    )
    expected = {
        rank: len(
            os.path.commonprefix([suffix, sorted_suffixes[rank - 1] if rank else ""])
        )
        for rank, suffix in enumerate(sorted_suffixes)
        if sorted_suffixes.index(suffix) == rank
    }
    assert {
        row.rank: row.lcp for row in lcp_array(suffixes, sequences).collect()
    } == expected


def test_suffix_comparison_does_not_copy_full_sequences(spark):
    rows = [(0, [b"a", b"b", b"a"])]
    sequences = stage(
        spark.createDataFrame(rows, "sequence bigint, symbols array<binary>")
    )
    plan = get_executed_plan(lcp_array(sort_suffixes(sequences)[0], sequences))
    comparisons = [node for node in plan.splitlines() if "zip_with" in node]
    assert comparisons and not any("symbols#" in node for node in comparisons)


def test_matches_reference_on_sample_corpus(spark, sample_dir, sample_docs):
    result_df = queries.line_dedup(spark, sample_dir)
    assert "Python" not in get_executed_plan(result_df)
    deduped_texts = [row["text"] for _, row in sorted(collect_by_id(result_df).items())]
    input_texts = [doc["text"] for _, doc in sorted(sample_docs.items())]
    assert input_texts != deduped_texts == reference_line_dedup(input_texts)


@pytest.mark.parametrize("min_lines, min_copies", [(1, 10), (4, 10), (4, 100_000)])
def test_matches_reference_on_overlapping_runs_and_edge_cases(
    spark, min_lines, min_copies
):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", "A", "a ", "", " \t", LONG_LINE]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(40)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "x\n" * 9,
        "\n".join(rng.choices(lines, k=30_000)),
    ]
    docs = make_docs_df(spark, texts)
    result = collect_by_id(
        remove_repeated_lines(docs, min_lines, min_copies=min_copies)
    )
    expected = reference_line_dedup(texts, min_lines, min_copies=min_copies)
    assert [result[n]["text"] for n in range(len(texts))] == expected


def test_removes_short_boilerplate_and_keeps_infrequent_repeats(spark):
    # These lines are synthetic. Duplicate rows must not push "The." to the frequency threshold.
    repeated_lines = ["Share this page"] * 300 + ["Log in"] * 10 + ["The."] * 9
    rows = [
        (n, f"before {n}\n{line}\nafter {n}") for n, line in enumerate(repeated_lines)
    ]
    result = collect_by_id(remove_repeated_lines(make_docs_df(spark, rows + rows[-3:])))
    modified_ids = {*range(1, 300), *range(301, 310)}
    expected = [
        f"before {n}\nafter {n}" if n in modified_ids else text for n, text in rows
    ]
    assert [result[n]["text"] for n, _ in rows] == expected


def test_removes_runs_with_duplicate_rows_null_ids_and_column_collisions(spark):
    text_with_repeats = f"own\nx\n\ny\nend\n{LONG_LINE}"
    rows = [
        (None, "x\ny"),
        (1, LONG_LINE),
        (2, text_with_repeats),
        (2, text_with_repeats),
        (3, "x\ny"),
        (4, "x"),
    ]
    docs = with_columns(
        make_docs_df(spark, rows),
        document="7",
        CUTS="8",
        lines="9",
        removed_lines="'old'",
    )
    result = rows_of(remove_repeated_lines(docs).orderBy("doc_id"))
    assert [row["text"] for row in result] == [
        "x\ny",
        LONG_LINE,
        "own\nend",
        "own\nend",
        "",
        "x",
    ]
    assert [row["removed_lines"] for row in result] == [0, 0, 4, 4, 2, 0]
    assert [tuple(run.values()) for run in result[2]["removed_runs"]] == [
        (1, 3),
        (5, 5),
    ]
    assert {(row["document"], row["CUTS"], row["lines"]) for row in result} == {
        (7, 8, 9)
    }


def test_empty_corpus(spark, no_documents_dir):
    assert queries.line_dedup(spark, no_documents_dir).count() == 0
