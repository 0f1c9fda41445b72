"""Per-document text counts and the ratios derived from them for quality scoring."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfpulse.llm import blocks

_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = b".,;:!?'\"()-"
# The UTF-8 byte values in each count. Non-ASCII characters are counted by their leading byte.
_COUNTED_BYTES = {
    "word_chars": {*range(0x80), *range(0xC0, 0x100)} - set(string.whitespace.encode()),
    "n_symbols": set(_SYMBOLS),
    "n_capitals": set(string.ascii_uppercase.encode()),
    "n_digits": set(string.digits.encode()),
    "n_stops": set(b"."),
    "n_commas": set(b",;:"),
    "n_exclamations": set(b"!?"),
    "n_other_marks": set(string.punctuation.encode()) - set(_SYMBOLS + _PUNCTUATION),
}
_IS_COUNTED = np.array(
    [[b in byte_set for byte_set in _COUNTED_BYTES.values()] for b in range(256)], float
)

COUNTS = (
    *_COUNTED_BYTES,
    "n_words",
    "n_doubled_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
# Each ratio is (numerator, denominator), and is 0 if the denominator is 0. Distinct-word and
# short-word ratios are deliberately omitted: they reflect length and language, not quality.
RATIOS = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "other_mark_share": ("n_other_marks", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "commas_per_word": ("n_commas", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` columns. All counts are 0 for null or empty text."""
    fields = dict.fromkeys(COUNTS, "bigint")
    return blocks.with_computed_columns(
        blocks.repartition_if_small(docs), count_statistics, fields
    )


def count_statistics(block: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``COUNTS`` for each text in a block, using exact, case-sensitive comparisons.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_doubled_words`` counts words equal to the previous word. ``n_repeat_words`` counts words in
    any trigram that occurs more than once in the text, including its first occurrence.
    """
    texts = blocks.as_bytes(block)
    histograms = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts
    ]
    counts = dict(
        zip(_COUNTED_BYTES, (histograms @ _IS_COUNTED).T.astype(np.int64), strict=True)
    )
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    counts["n_lines"] = np.array([len(lines) for lines in lines_by_text])
    counts["n_dup_lines"] = np.array(
        [len(lines) - len(set(lines)) for lines in lines_by_text]
    )
    return counts | _count_words(blocks.Words.of(block))


def _count_words(words: blocks.Words) -> dict[str, np.ndarray]:
    text_indices = words.owners
    radix = np.int64(len(words.codes))

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(words.counts))

    # Word IDs are unique to each text, so an n-gram spanning two texts never counts as a repeat.
    unigrams, _ = blocks.numbered(text_indices * radix + words.codes)
    bigrams, _ = blocks.numbered(unigrams[:-1] * radix + unigrams[1:])
    trigrams, _ = blocks.numbered(bigrams[:-1] * radix + unigrams[2:])
    repeat_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    repeat_mask = np.zeros(len(text_indices), bool)
    repeat_mask[repeat_starts[:, None] + np.arange(3)] = True
    return {
        "n_words": words.counts,
        "n_doubled_words": count_per_text(
            text_indices[1:][unigrams[1:] == unigrams[:-1]]
        ),
        "n_repeat_words": count_per_text(text_indices[repeat_mask]),
    }


def labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``COUNTS`` and ``quality`` for documents labelled 0 (bad) or 1 (good).

    Statistics are computed before the join to avoid shuffling the text. Labels are deduplicated;
    null IDs and other label values are ignored.
    """
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS quality"
    )
    stats_df = with_statistics(docs.select("doc_id", "text")).drop("text")
    return stats_df.join(valid_labels.distinct(), "doc_id")
