import numpy as np
import pyarrow as pa
import pytest

from shelfpulse.frames import with_columns
from shelfpulse.llm import queries
from shelfpulse.llm.language_id import (
    CharNgramHasher,
    fit_language_classifier,
    identify_languages,
)
from tests.llm.support import SYLLABLES, collect_by_id, make_docs_df, get_fold, prose
from tests.support import rows_of


def grams_of(text):
    padded = f" {text.lower()} "
    return {
        padded[n : n + size]
        for size in (1, 2, 3)
        for n in range(len(padded) - size + 1)
    }


def cosine_kernel(texts_a, texts_b):
    ngrams_a = list(map(grams_of, texts_a))
    ngrams_b = list(map(grams_of, texts_b))
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngrams_b] for a in ngrams_a]
    )


def test_presence_vector_dot_product_counts_shared_ngrams():
    texts = ["Banana", "bandana", "ÑANDÚ ñandú", "a"]
    (vectors,) = CharNgramHasher().presence(pa.array(texts))
    expected = [[len(grams_of(a) & grams_of(b)) for b in texts] for a in texts]
    assert (vectors.astype(int) @ vectors.T).tolist() == expected


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    languages = sorted(SYLLABLES)
    examples = [(prose(n, 6, languages[n % 3]), languages[n % 3]) for n in range(18)]
    texts = [text for text, _ in examples]
    mixed_texts = [
        f"{prose(50 + n, 4, languages[n])} {prose(60, 2, languages[n - 1])}"
        for n in range(3)
    ]
    train_df = spark.createDataFrame(examples, "text string, lang string")
    classifier = fit_language_classifier(
        train_df, ridge=0.01, spectrum=CharNgramHasher(bits=20)
    )
    regularized_kernel = cosine_kernel(texts, texts) + 0.01 * 18 * np.eye(18)
    outputs = cosine_kernel(mixed_texts, texts) @ np.linalg.solve(
        regularized_kernel, np.tile(np.eye(3), (6, 1))
    )
    rows = rows_of(
        identify_languages(make_docs_df(spark, mixed_texts), classifier).sort("doc_id")
    )
    assert [row["lang_pred"] for row in rows] == [
        languages[n] for n in outputs.argmax(axis=1)
    ]
    expected_scores = outputs.max(axis=1) / outputs.clip(0).sum(axis=1)
    assert [row["lang_score"] for row in rows] == pytest.approx(
        expected_scores, abs=1e-3
    )


def test_accuracy_on_held_out_documents(spark, sample_dir, sample_docs):
    rows = collect_by_id(queries.language_predictions(spark, sample_dir))
    assert all(row["held_out"] == (get_fold(n, 4) == 2) for n, row in rows.items())
    held_out_ids = [n for n, row in rows.items() if row["held_out"]]
    assert (
        np.mean([rows[n]["lang_pred"] == sample_docs[n]["lang"] for n in held_out_ids])
        >= 0.98
    )


def test_handles_edge_case_and_very_long_texts(spark, odd_dir):
    rows = collect_by_id(queries.language_predictions(spark, odd_dir))
    assert all(0 <= row["score"] <= 1 for row in rows.values())
    assert {n for n, row in rows.items() if row["lang_pred"] == "und"} == {
        300,
        301,
        302,
        304,
    }
    assert [rows[n]["lang_pred"] for n in range(150)] == list(SYLLABLES) * 50
    assert rows[311]["lang_pred"] == "north"


@pytest.mark.parametrize(
    ("lang", "predicted"), [("string(NULL)", "und"), ("'it\\'s'", "it's")]
)
def test_single_or_null_language_with_duplicates_and_column_collisions(
    spark, lang, predicted
):
    docs = with_columns(
        make_docs_df(spark, [(None, "abc")] * 3), lang=lang, lang_pred="1", draw="2"
    )
    rows = rows_of(identify_languages(docs, fit_language_classifier(docs)))
    assert [(row["lang_pred"], row["draw"]) for row in rows] == [(predicted, 2)] * 3


def test_each_language_gets_a_landmark_when_languages_exceed_landmark_count(spark):
    scripts = {
        f"script{n}": "".join(chr(0x4E00 + 4 * n + k) for k in range(4))
        for n in range(300)
    }
    docs = spark.createDataFrame(list(scripts.items()), "lang string, text string")
    rows = rows_of(identify_languages(docs, fit_language_classifier(docs)))
    assert len(rows) == 300 and all(row["lang_pred"] == row["lang"] for row in rows)


def test_breaks_ties_alphabetically(spark):
    docs = spark.createDataFrame(
        [("b", "same"), ("a", "same")], "lang string, text string"
    )
    rows = rows_of(identify_languages(docs, fit_language_classifier(docs)))
    assert [(row["lang_pred"], row["lang_score"]) for row in rows] == [("a", 0.5)] * 2


def test_empty_corpus(spark, no_documents_dir):
    assert queries.language_predictions(spark, no_documents_dir).count() == 0
