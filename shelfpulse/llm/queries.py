"""Queries that run each corpus operator on a full table in ``data_dir``, usually ``documents``.

Models are trained on a fixed split of the documents, so their results on the rest, marked
``held_out``, show how well they generalise. Vocabularies are loaded from ``tokenizer_dir``, which
defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.frames import with_columns, project
from shelfpulse.llm import (
    bpe,
    language_id,
    quality_classifier,
    quality_rules,
    resampling,
)
from shelfpulse.llm.exact_dedup import exact_duplicates
from shelfpulse.llm.language_model import train_and_score
from shelfpulse.llm.line_dedup import remove_repeated_lines
from shelfpulse.llm.near_dedup import near_duplicate_groups
from shelfpulse.llm.packing import pack_documents
from shelfpulse.llm.sharding import assign_shards
from shelfpulse.llm.url_filter import (
    UrlRule,
    classify_urls,
    label_by_content,
    learn_templates,
)
from shelfpulse.sources.tables import get_table_path
from shelfpulse.workspace import make_unique_path

CLASSIFIER_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"
LANGUAGE_MODEL_HELD_OUT = "crc32(string(doc_id)) % 10 <=> 0"
MIN_QUALITY_SCORE = 0.7
VOCABULARY = "byte_bpe_50k"
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, "labels")).filter(
        f"NOT {CLASSIFIER_HELD_OUT}"
    )


def vocabulary_path(suffix: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], f"{VOCABULARY}.{suffix}"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    # A streaming source only accepts a single file as a glob, which also matches a directory.
    source = get_table_path(data_dir, "{documents}")
    groups = exact_duplicates(spark, source, make_unique_path(spark, "exact-dedup"))
    return with_columns(groups, text_sha256="lower(hex(digest))").drop("digest")


EXACT_DEDUP_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW equal AS (PARTITION BY content)"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and report the removed spans."""
    return remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each text's token count and digests of its token ids and decoded bytes."""
    vocabulary = bpe.load_ranks(vocabulary_path("tiktoken", tokenizer_dir))
    encoded = bpe.encode_texts(
        read_documents(spark, data_dir).select("doc_id", "text"), vocabulary
    )
    return project(
        bpe.decode_ids(encoded.drop("text"), vocabulary),
        "doc_id",
        "n_tokens",
        ids_sha256="sha2(token_ids, 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each text is of good quality, and the predicted label."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = quality_classifier.fit_quality_model(
        docs.filter(f"NOT {CLASSIFIER_HELD_OUT}"), read_training_labels(spark, data_dir)
    )
    return project(
        quality_classifier.score_quality(docs, model),
        "doc_id",
        held_out=CLASSIFIER_HELD_OUT,
        score="quality_score",
        predicted=f"int(quality_score >= {MIN_QUALITY_SCORE}D)",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under the language model and a unigram baseline."""
    texts = read_documents(spark, data_dir)
    docs = project(texts, "doc_id", "text", held_out=LANGUAGE_MODEL_HELD_OUT)
    model, scores = train_and_score(docs, "NOT held_out")
    return project(
        scores,
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens=f"{model.train_tokens}L",
        base_score="unigram_score",
        score="model_score",
    )


UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'), ''))
        AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(n)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 0.1::DOUBLE) / (train_tokens + 0.1 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens"""


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    vocabulary = bpe.load_tokenizer_json(vocabulary_path("json", tokenizer_dir))
    sequences = pack_documents(read_documents(spark, data_dir), vocabulary)
    return explode_pieces(sequences).drop("token_ids")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its slice of token ids and their checksum."""
    pieces = with_columns(
        sequences.selectExpr("sequence_id", "token_ids", "inline(pieces)"),
        token_ids="substring(token_ids, int(4 * offset + 1), int(4 * length))",
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards balanced by byte size."""
    docs = with_columns(
        read_documents(spark, data_dir), text_crc32="crc32(coalesce(text, ''))"
    )
    assigned = with_columns(
        assign_shards(docs, shards=8), law="'bytes'", grown_shard="int(NULL)"
    )
    return assigned.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by the retained document."""
    return near_duplicate_groups(read_documents(spark, data_dir)).drop("document")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely language of each text."""
    docs = read_documents(spark, data_dir)
    classifier = language_id.fit_language_classifier(
        docs.filter(f"NOT {CLASSIFIER_HELD_OUT}")
    )
    return project(
        language_id.identify_languages(docs.select("doc_id", "text"), classifier),
        "doc_id",
        held_out=CLASSIFIER_HELD_OUT,
        lang_pred="lang_pred",
        score="lang_score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each text passes the base and learned rules, and which rule rejects it."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    rules = quality_rules.learn_rules(
        docs.filter(f"NOT {CLASSIFIER_HELD_OUT}"), read_training_labels(spark, data_dir)
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = quality_rules.apply_rules(docs, rules)
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


BASE_RULES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS three
    FROM places WINDOW along AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each URL in ``pages`` as allowed or blocked, by rule or by path template.

    The templates are learned from labels that the quality classifier assigns to the page content.
    """
    pages = spark.read.parquet(get_table_path(data_dir, "pages"))
    docs = read_documents(spark, data_dir).filter(f"NOT {CLASSIFIER_HELD_OUT}")
    model = quality_classifier.fit_quality_model(
        docs, read_training_labels(spark, data_dir)
    )
    tree = learn_templates(label_by_content(pages, model))
    return classify_urls(pages.select("page_id", "url"), tree, URL_RULES).drop("url")


URL_RULES_SQL = """
WITH rules(verdict, host, path) AS (VALUES
    ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, r.verdict
FROM located u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each text by its similarity to the ``benchmark`` corpus and rank the sampled 5%."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = resampling.fit_importance(
        docs, spark.read.parquet(get_table_path(data_dir, "benchmark"))
    )
    return resampling.draw(docs, model).drop("document")
