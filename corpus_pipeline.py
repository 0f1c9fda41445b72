"""Pipeline that filters, deduplicates, tokenizes and packs documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All but the
last preserve the input schema, so a stage can be skipped or rerun. Text is never truncated on
read, extra columns pass through unchanged (including nulls), and empty input produces empty
output.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.frames import has_column, project
from shelfpulse.llm.bpe import load_tokenizer_json
from shelfpulse.llm.language_id import fit_language_classifier, identify_languages
from shelfpulse.llm.line_dedup import has_word, remove_repeated_lines
from shelfpulse.llm.near_dedup import drop_near_duplicates
from shelfpulse.llm.packing import pack_documents
from shelfpulse.llm.quality_classifier import fit_quality_model, score_quality
from shelfpulse.llm.queries import (
    CLASSIFIER_HELD_OUT,
    MIN_QUALITY_SCORE,
    explode_pieces,
    read_documents,
    read_training_labels,
    vocabulary_path,
)
from shelfpulse.workspace import stage

log = logging.getLogger(__name__)

MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null text or text with no words.

    The score threshold is inclusive, and duplicate texts or rows get the same result. Filtering is
    skipped unless the training data contains both positive and negative labels.
    """
    train_df = docs.filter(f"NOT {CLASSIFIER_HELD_OUT}")
    model = fit_quality_model(train_df, read_training_labels(spark, sf_dir))
    if not model.can_judge:
        log.warning(
            "good or bad labels are lacking, so no document is dropped for its quality"
        )
        return docs
    scored_df = score_quality(_wrap_input_rows(docs), model)
    return scored_df.filter(F.col("quality_score") >= MIN_QUALITY_SCORE).select(
        "given.*"
    )


def keep_identified_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a top language score below ``MIN_LANGUAGE_SCORE``.

    Null and empty texts are dropped. A two-language tie passes, and duplicate texts or rows get the
    same result. Filtering is skipped if no training document has a ``lang`` label.
    """
    classifier = fit_language_classifier(docs.filter(f"NOT {CLASSIFIER_HELD_OUT}"))
    if not classifier.languages:
        log.warning("no document has a language, so none is dropped for it")
        return docs
    scored_df = identify_languages(_wrap_input_rows(docs), classifier)
    return scored_df.filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE).select("given.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose all words.

    ``n_chars`` is recomputed for modified texts. Null and empty texts are unchanged. Among
    identical texts, the smallest id keeps its lines; duplicate rows get the same result.
    """
    df = _wrap_input_rows(docs).withColumn(
        "given", F.col("given").withField("text", F.lit(""))
    )
    deduped_df = remove_repeated_lines(df).filter(
        f"removed_lines = 0 OR {has_word('text')}"
    )
    row = F.col("given").withField("text", F.col("text"))
    if has_column(docs, "n_chars"):
        row = row.withField(
            "n_chars", F.expr("if(removed_lines = 0, given.n_chars, length(text))")
        )
    return deduped_df.select(row.alias("given")).select("given.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest document id.

    Null ids sort first. Null texts and texts with no words never match and are always retained.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per chunk with its ids.

    Null or empty text encodes to a single end-of-text token. Duplicate rows are packed too, and
    ties in length are broken by ascending id.
    """
    return explode_pieces(
        pack_documents(docs, load_tokenizer_json(vocabulary_path("json")))
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_identified_language),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original row in ``given`` to avoid name clashes."""
    return project(docs, "doc_id", "text", given="struct(*)")
