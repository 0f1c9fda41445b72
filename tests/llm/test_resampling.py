import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from shelfpulse.frames import with_columns
from shelfpulse.llm import queries, short_hashes
from shelfpulse.llm.ngram_table import WORDS_PER_BATCH, Ngrams, NgramTable
from shelfpulse.llm.resampling import (
    HashedNgramFeatures,
    ImportanceModel,
    draw,
    select_sampled_documents,
    fit_importance,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, lowercase_ascii, prose
from tests.support import assert_same_rows, load_table, rows_of


def noise_of(doc_id):
    bits = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((bits + 0.5) / 4294967296)))


def reference_resample(docs, targets, percent=5):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    def hash_ngrams(text):
        words = tokenize(text)
        ngrams = (
            words[n : n + size]
            for size in (1, 2, 3)
            for n in range(len(words) - size + 1)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % 10000 for ngram in ngrams]

    features = [hash_ngrams(text) for _, text in docs]
    raw_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    raw_total = raw_counts.total() + 10000
    target_total = target_counts.total() + 10000
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in range(10000)
    ]
    rows = []
    for (doc_id, text), buckets in zip(docs, features, strict=True):
        weight = sum(log_ratios[bucket] for bucket in buckets)
        row = {
            "doc_id": doc_id,
            "n_words": len(tokenize(text)),
            "n_features": len(buckets),
        }
        rows.append(
            row | {"weight": weight, "score": weight + noise_of(doc_id), "rank": None}
        )
    eligible = [row for row in rows if row["n_words"] >= 20]
    eligible.sort(key=lambda row: (-row["score"], row["doc_id"]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row["rank"] = rank
    return rows


@pytest.mark.parametrize("length", range(1, short_hashes.STRIPE))
def test_short_hashes_match_xxhash_and_zlib(length):
    rows = np.random.default_rng(length).integers(0, 256, (50, length), np.uint8)
    assert short_hashes.xxh64(rows).tolist() == list(map(xxhash.xxh64_intdigest, rows))
    assert short_hashes.crc32(rows).tolist() == list(map(zlib.crc32, rows))


@pytest.mark.parametrize("key_of", [xxhash.xxh64_intdigest, len, lambda _: 2**64 - 1])
def test_hash_collisions_are_resolved_by_comparing_bytes(key_of, monkeypatch):
    monkeypatch.setattr(xxhash, "xxh64_intdigest", key_of)
    ngrams = np.array([word.encode() for word in prose(0, 300).split()], object)
    table = NgramTable.of(Ngrams(ngrams), 97)
    assert table.buckets[table.slots].tolist() == [
        zlib.crc32(ngram) % 97 for ngram in ngrams
    ]
    assert table.counts[table.slots].tolist() == [
        list(ngrams).count(ngram) for ngram in ngrams
    ]
    assert np.count_nonzero(table.counts) == len(set(ngrams))


def test_resampling_query_matches_reference(spark, sample_dir, sample_docs):
    docs = [(doc_id, row["text"]) for doc_id, row in sample_docs.items()]
    expected = reference_resample(
        docs, [row["text"] for row in load_table(sample_dir, "benchmark")]
    )
    result_df = queries.importance_resampling(spark, sample_dir)
    assert {data_type for _, data_type in result_df.dtypes} == {"bigint"}
    assert_same_rows(rows_of(result_df), expected)


@pytest.mark.parametrize(
    "percent, targets", [(30, [prose(0), None]), (100, []), (0, [""])]
)
def test_handles_edge_case_duplicate_and_long_texts(spark, percent, targets):
    texts = [
        *EDGE_CASE_TEXTS,
        "A_b`C{d}9:Z@",
        "end",
        "start of",
        *map(prose, range(30)),
    ]
    texts += [" ".join("x" * size for size in (31, 32, 33, 500, 500, 15, 15, 16))]
    texts += [
        prose(1, n_words)
        for n_words in (19, 20, WORDS_PER_BATCH + 1, 2 * WORDS_PER_BATCH + 5)
    ]
    docs = [*enumerate(texts), (20, texts[20]), (-4, prose(0))]
    docs_df = make_docs_df(spark, docs)
    result_df = draw(
        docs_df, fit_importance(docs_df, make_docs_df(spark, targets)), percent
    )
    assert_same_rows(
        rows_of(result_df),
        reference_resample(docs, targets, percent),
        ignoring=["document"],
    )


def test_ties_prefer_lower_doc_id(spark):
    tied_noise, _ = Counter(map(noise_of, range(3000))).most_common(1)[0]
    ids = [doc_id for doc_id in range(3000) if noise_of(doc_id) == tied_noise][:4]
    model = ImportanceModel(HashedNgramFeatures(buckets=1), np.zeros(1, np.int64))
    result_df = draw(
        make_docs_df(spark, [(doc_id, prose(doc_id)) for doc_id in ids]), model, 50
    )
    assert [row.rank for row in result_df.orderBy("doc_id").collect()] == [
        1,
        2,
        None,
        None,
    ]


def test_sampled_documents_match_target_distribution(spark):
    languages = ["south" if n % 10 == 0 else "north" for n in range(200)]
    docs_df = make_docs_df(
        spark, [prose(n, 60, language) for n, language in enumerate(languages)]
    )
    target_df = make_docs_df(spark, [prose(1000 + n, 200, "south") for n in range(50)])
    sampled_df = select_sampled_documents(
        with_columns(docs_df, document="7"),
        draw(docs_df, fit_importance(docs_df, target_df)),
    )
    assert sampled_df.columns == ["doc_id", "text", "document"]
    assert [languages[row.doc_id] for row in sampled_df.collect()] == ["south"] * 10


def test_handles_null_ids_column_collisions_and_empty_input(spark):
    docs_df = with_columns(
        make_docs_df(spark, [(None, "a b")]),
        RANK="'old'",
        whole="1",
        passed="int(NULL)",
    )
    model = fit_importance(docs_df.limit(0), docs_df.limit(0))
    expected = {
        "doc_id": None,
        "whole": 1,
        "passed": None,
        "n_words": 2,
        "n_features": 3,
    }
    expected |= {"weight": 0, "score": noise_of(""), "rank": 1}
    assert rows_of(draw(docs_df, model, 100, min_words=1).drop("document")) == [
        expected
    ]
    assert draw(docs_df.limit(0), model).count() == 0
