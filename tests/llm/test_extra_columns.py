"""Check that input columns named like internal columns pass through without affecting results."""

import ast
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfpulse import llm
from shelfpulse.llm import bpe, queries
from shelfpulse.llm.language_id import fit_language_classifier, identify_languages
from shelfpulse.llm.language_model import score_texts, train_language_model
from shelfpulse.llm.line_dedup import remove_repeated_lines
from shelfpulse.llm.near_dedup import drop_near_duplicates
from shelfpulse.llm.quality_classifier import fit_quality_model, score_quality
from shelfpulse.llm.quality_rules import apply_rules, learn_rules
from shelfpulse.llm.resampling import draw, fit_importance
from shelfpulse.llm.sharding import assign_shards
from shelfpulse.workspace import stage
from tests.llm.support import DOCUMENTS_SCHEMA, junk, prose, write_corpus
from tests.support import assert_same_rows, rows_of

OPERATORS = {
    "line_dedup": lambda docs, **_: remove_repeated_lines(docs),
    "near_dedup": lambda docs, **_: drop_near_duplicates(docs),
    "sharding": lambda docs, **_: assign_shards(docs, shards=2),
    "language_id": lambda docs, **_: identify_languages(
        docs, fit_language_classifier(docs)
    ),
    "language_model": lambda docs, **_: score_texts(
        docs, train_language_model(docs, exchanges=0)
    ),
    "resampling": lambda docs, **_: draw(
        docs, fit_importance(docs, docs.filter("doc_id < 3")), 50
    ),
    "classifier": lambda docs, labels, **_: score_quality(
        docs, fit_quality_model(docs, labels)
    ),
    "rules": lambda docs, labels, **_: apply_rules(docs, learn_rules(docs, labels)),
    "bpe": lambda docs, ranks, **_: bpe.decode_ids(
        bpe.encode_texts(docs, ranks), ranks
    ),
}


def find_internal_column_names():
    """Collect candidate column names from the subpackage's kwargs and identifier-like strings."""
    trees = (
        ast.parse(file.read_bytes()) for file in Path(llm.__file__).parent.glob("*.py")
    )
    nodes = [node for tree in trees for node in ast.walk(tree)]
    names = {node.arg for node in nodes if isinstance(node, ast.keyword)}
    names |= {node.value for node in nodes if isinstance(node, ast.Constant)}
    return {
        name.lower() for name in names if isinstance(name, str) and name.isidentifier()
    }


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    texts = [
        *map(prose, range(12)),
        prose(0),
        prose(1, line_words=9),
        None,
        *map(junk, range(9)),
    ]
    rows = [(n, text, "north") for n, text in enumerate(texts)]
    labels = [(n, int(n < 14)) for n in range(len(texts))]
    return write_corpus(tmp_path_factory.mktemp("plain"), rows, labels)


@pytest.mark.parametrize("operator", OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(
    spark, corpus_dir, vocabulary, operator
):
    docs = queries.read_documents(spark, corpus_dir)
    inputs = {
        "labels": queries.read_training_labels(spark, corpus_dir),
        "ranks": vocabulary,
    }
    names = sorted(find_internal_column_names() - set(DOCUMENTS_SCHEMA.names))
    names = [
        *names[::2],
        *map(str.upper, names[1::2]),
        "with.dot",
        "with space",
        "with`tick",
    ]
    wide_df = stage(docs.withColumns(dict.fromkeys(names, F.lit("own"))))

    baseline_df, result_df = (
        OPERATORS[operator](df, **inputs) for df in (docs, wide_df)
    )
    passthrough = {
        name: "own" for name in names if name.lower() not in baseline_df.columns
    }
    assert_same_rows(
        rows_of(result_df), [row | passthrough for row in rows_of(baseline_df)]
    )
