from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from shelfpulse.frames import with_columns
from shelfpulse.llm import queries
from shelfpulse.llm.quality_classifier import (
    extract_features,
    fit_quality_model,
    score_quality,
)
from shelfpulse.llm.quality_rules import (
    MEASURES,
    DecisionList,
    Threshold,
    apply_rules,
    fit_decision_list,
    learn_rules,
)
from shelfpulse.llm.text_statistics import count_statistics
from tests.llm.support import (
    collect_by_id,
    make_docs_df,
    get_fold,
    junk,
    prose,
    run_duckdb_query,
    write_corpus,
)
from tests.support import assert_same_rows, load_table, rows_of


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, quality int")


def test_classifier_is_accurate_on_held_out_documents(spark, sample_dir, sample_labels):
    scores = collect_by_id(queries.quality_scores(spark, sample_dir))
    assert all(row["held_out"] == (get_fold(n, 4) == 2) for n, row in scores.items())
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in scores.values())
    is_correct = [
        scores[n]["predicted"] == label
        for n, label in sample_labels.items()
        if scores[n]["held_out"]
    ]
    assert np.mean(is_correct) >= 0.97


def test_scores_match_reference_gaussian_classifier(spark):
    texts = [prose(n, 20 + n) for n in range(90)]
    labels = np.array([int(len(text) % 3 > 0) for text in texts])
    docs_df = make_docs_df(spark, texts)
    model = fit_quality_model(
        docs_df, make_labels_df(spark, labels.tolist()), pooling=0, shrinkage=0.3
    )
    features = extract_features(count_statistics(pa.array(texts, pa.large_string())))
    densities = []
    for class_features in (features[labels == 0], features[labels == 1]):
        cov = 0.7 * np.cov(class_features.T, bias=True) + 0.3 * np.diag(
            features.var(axis=0).clip(1e-3)
        )
        centered = features - class_features.mean(axis=0)
        distances = np.einsum("ij,jk,ik->i", centered, np.linalg.inv(cov), centered)
        densities.append(
            (len(class_features) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(cov))
        )
    scores = collect_by_id(score_quality(docs_df, model))
    actual = [scores[n]["quality_score"] for n in range(len(texts))]
    assert actual == pytest.approx(densities[1] / sum(densities), abs=1e-6)


def test_scores_edge_case_texts_without_leaking_held_out_labels(
    spark, odd_dir, tmp_path
):
    scores = collect_by_id(queries.quality_scores(spark, odd_dir))
    assert all(0 <= row["score"] <= 1 for row in scores.values())
    assert [scores[n]["score"] for n in (300, 301, 302)] == [0, 0, 0]
    assert [scores[n]["predicted"] for n in range(240)] == [1] * 150 + [0] * 90
    flipped_labels = [(n, int((n < 150) != (get_fold(n, 4) == 2))) for n in range(240)]
    docs = [(doc["doc_id"], doc["text"]) for doc in load_table(odd_dir, "documents")]
    rescored_df = queries.quality_scores(
        spark, write_corpus(tmp_path, docs, flipped_labels)
    )
    assert_same_rows(rows_of(rescored_df), list(scores.values()))


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1], 0.75), ([0, None], 1 / 3)]
)
def test_score_falls_back_to_smoothed_prior_when_class_is_missing(spark, labels, score):
    rows = [(0, prose(0)), (1, junk(1)), (None, "twice"), (None, "twice")]
    docs_df = with_columns(
        make_docs_df(spark, rows), quality="'own'", quality_score="'old'", n_words="-1"
    )
    scored_rows = rows_of(
        score_quality(
            docs_df, fit_quality_model(docs_df, make_labels_df(spark, labels))
        )
    )
    assert [row["quality_score"] for row in scored_rows] == pytest.approx([score] * 4)
    assert {(row["quality"], row["n_words"]) for row in scored_rows} == {("own", -1)}
    assert learn_rules(docs_df, make_labels_df(spark, labels)) == DecisionList(())


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "no_documents_dir"])
def test_base_statistics_match_duckdb(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    rows = rows_of(queries.quality_verdicts(spark, data_dir))
    assert_same_rows(
        rows,
        run_duckdb_query(queries.BASE_RULES_SQL, data_dir),
        ["kept", "rejected_by"],
    )
    assert all(
        row["kept"] == (not row["base_failed"] and not row["rejected_by"])
        for row in rows
    )


def test_learned_rules_are_accurate_on_held_out_documents(
    spark, sample_dir, sample_labels
):
    results = collect_by_id(queries.quality_verdicts(spark, sample_dir))
    held_out_ids = [
        n
        for n in sample_labels
        if get_fold(n, 4) == 2 and not results[n]["base_failed"]
    ]
    assert (
        np.mean([results[n]["kept"] == sample_labels[n] for n in held_out_ids]) >= 0.97
    )


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    examples = rng.random((6000, len(MEASURES)))
    is_bad = (examples[:, 2] > 0.85) | (
        (examples[:, 3] > 0.6) & (examples[:, 5] <= 0.3)
    )
    model = fit_decision_list(examples, is_bad ^ (rng.random(6000) < 0.02), 0.8)
    feature_names = list(MEASURES)
    rule_features = [{threshold.measure for threshold in rule} for rule in model.rules]
    assert any(feature_names[2] in features for features in rule_features)
    assert any(
        {feature_names[3], feature_names[5]} <= features for features in rule_features
    )
    rule_masks = [
        np.all([threshold.holds(examples) for threshold in rule], axis=0)
        for rule in model.rules
    ]
    assert np.mean(np.any(rule_masks, axis=0) == is_bad) > 0.99


def test_reports_first_matching_rule_with_duplicate_rows_and_column_collisions(spark):
    high_symbol_share = Threshold("symbol_share", True, 0.1)
    low_word_count = Threshold("n_words", False, 100)
    rows = [(0, junk(0, 60)), (1, junk(0)), (2, prose(0)), (None, None), (None, None)]
    docs_df = with_columns(
        make_docs_df(spark, rows), kept="'old'", n_words="-1", draw="4"
    )
    rules = DecisionList(((high_symbol_share, low_word_count), (high_symbol_share,)))
    results = rows_of(apply_rules(docs_df, rules).sort("doc_id"))
    assert [(row["kept"], row["rejected_by"], row["draw"]) for row in results] == [
        (False, None, 4),
        (False, None, 4),
        (False, "symbol_share > 0.1 and n_words <= 100", 4),
        (False, "symbol_share > 0.1", 4),
        (True, None, 4),
    ]


def test_empty_corpus_returns_no_scores(spark, no_documents_dir):
    assert queries.quality_scores(spark, no_documents_dir).count() == 0


def reference_sequential_covering(rows):
    """Run sequential covering on (values, is_bad) rows with a brute-force threshold search."""

    def filter_by_rule(rule, subset):
        return [
            r
            for r in subset
            if all((r[0][n] > threshold) == above for n, above, threshold in rule)
        ]

    def bad_rate(subset, smoothing=0):
        return (sum(is_bad for _, is_bad in subset) + smoothing) / (
            len(subset) + 2 * smoothing
        )

    def foil_gain(condition, subset):
        matched = filter_by_rule([condition], subset)
        precision = bad_rate(matched)
        return precision and sum(is_bad for _, is_bad in matched) * np.log(
            precision / bad_rate(subset)
        )

    def grow_rule(subset):
        columns = [
            sorted({values[n] for values, _ in subset}) for n in range(len(MEASURES))
        ]
        conditions = [
            (n, above, (low + high) / 2)
            for n, column in enumerate(columns)
            for above in (False, True)
            for low, high in pairwise(column)
        ]
        best = max(
            conditions, key=lambda condition: foil_gain(condition, subset), default=None
        )
        return (
            [best, *grow_rule(filter_by_rule([best], subset))]
            if best and foil_gain(best, subset) > 1e-9
            else []
        )

    candidates = []
    for fold in range(3):
        by_label = ([row for row in rows if row[1] == label] for label in (False, True))
        held_out = [
            row
            for subset in by_label
            for n, row in enumerate(subset, 1)
            if n % 3 == fold
        ]
        unpruned_rule = grow_rule([row for row in rows if row not in held_out])
        prefixes = [unpruned_rule[:size] for size in range(1, len(unpruned_rule) + 1)]
        rule = max(
            prefixes,
            key=lambda rule: bad_rate(filter_by_rule(rule, held_out), 1),
            default=None,
        )
        matches = (
            [filter_by_rule(rule, subset) for subset in (held_out, rows)]
            if rule
            else [[]]
        )
        if matches[0] and min(map(bad_rate, matches)) >= 0.8:
            candidates.append(rule)
    if not candidates:
        return []
    rule = max(candidates, key=lambda rule: bad_rate(filter_by_rule(rule, rows), 1))
    covered = filter_by_rule(rule, rows)
    thresholds = {(list(MEASURES)[n], above): threshold for n, above, threshold in rule}
    return [
        thresholds,
        *reference_sequential_covering([row for row in rows if row not in covered]),
    ]


def test_learned_rules_match_reference_and_ties_prefer_first_feature():
    rng = np.random.default_rng(0)
    examples = rng.integers(0, 8, (300, len(MEASURES))).astype(float)
    examples[:, 5] = examples[:, 0]
    is_bad = (examples[:, 0] > 5) | (examples[:, 1] < 3) & (examples[:, 2] > 3)
    is_bad ^= rng.random(300) < 0.03
    rules = fit_decision_list(examples, is_bad, 0.8).rules
    thresholds = [
        {(feature, above): threshold for feature, above, threshold in rule}
        for rule in rules
    ]
    assert thresholds == reference_sequential_covering(
        list(zip(examples.tolist(), is_bad.tolist(), strict=True))
    )
    used_features = {feature for rule in thresholds for feature, _ in rule}
    assert (
        used_features >= set(list(MEASURES)[:3])
        and list(MEASURES)[5] not in used_features
    )
