"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping the first copy.

A line's id is its SHA-256 truncated to 128 bits. Unique lines cannot be part of a repeat, so they
act as separators and the suffix array covers only the segments between them. Texts are scanned in
place and shuffled once, to join with the spans to remove. No Python runs on the executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.frames import aggregate, with_columns, project
from shelfpulse.functions.sql import let, matches
from shelfpulse.llm.blocks import document_key, unique_column_name
from shelfpulse.llm.distributed import skew_join
from shelfpulse.llm.suffix_array import lcp_array, lcp_intervals, sort_suffixes
from shelfpulse.workspace import stage

_LINES = r"split(text, '\n')"


def has_word(text: str) -> str:
    return matches(text, r"[^\x20\x09-\x0D]")


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 40, min_copies: int = 10
) -> DataFrame:
    """Keep only the first copy of each repeated run of lines, within and across documents.

    A repeat qualifies if it spans at least ``min_lines`` lines or is a single line of at least
    ``min_chars`` characters. Shorter lines may repeat by chance, so they count as boilerplate only
    if they occur at least ``min_copies`` times in the corpus. Copies are ordered by ``doc_id``,
    then line number, and may overlap. Lines are split on line feeds and compared exactly. Blank
    lines neither count towards nor break a run, and are removed only between removed lines.

    Returns every row with deduplicated ``text``, ``removed_lines`` and ``removed_runs``, which
    lists the ``first_line`` and ``last_line`` (0-based, in the input) of each maximal removed run.

    Null and empty texts are unchanged, and fully duplicated texts become empty. Null ids sort
    first, and different texts with the same id are ordered by hash. Rows with the same id and text
    are treated as one document and get the same result. Texts are searched in full, regardless of
    length. Other columns pass through unless they share a name with an output column. Empty input
    returns no rows.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    sequences = stage(_find_repeated_runs(docs))
    spans = _merge_spans(
        _find_duplicate_spans(sequences, min_lines, min_chars, min_copies)
    )
    key_col = unique_column_name(docs, "document")
    spans_col = unique_column_name(docs, "cuts")
    spans_by_doc = aggregate(
        spans, ["document"], cuts="sort_array(collect_list(struct(start, stop)))"
    )
    with_spans = docs.join(
        spans_by_doc.toDF(key_col, spans_col), document_key() == F.col(key_col), "left"
    )
    return _remove_spans(with_spans, spans_col).drop(key_col, spans_col)


def _find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Return one sequence per run of lines that each occur more than once in the corpus."""
    non_blank_lines = f"posexplode(filter({_LINES}, line -> {has_word('line')}))"
    # Wrap the key in a generator so it is computed once per document rather than once per line.
    keyed = docs.select(F.explode(F.array(document_key())).alias("document"), "text")
    lines = project(
        keyed.selectExpr("document", non_blank_lines),
        "document",
        line="pos",
        symbol="unhex(substring(sha2(col, 256), 1, 32))",
        chars="length(col)",
    )
    lines = stage(lines)
    repeated_symbols = (
        lines.groupBy("symbol").count().filter("count > 1").select("symbol")
    )
    line_window = "OVER (PARTITION BY document ORDER BY line)"
    repeated_lines = with_columns(
        skew_join(lines, repeated_symbols, ["symbol"], "left_semi"),
        stretch=f"line - dense_rank() {line_window}",
        of_repeated_row=f"line <=> lag(line) {line_window}",
    ).filter("NOT of_repeated_row")
    sorted_lines = "sort_array(collect_list(struct(line, symbol, chars)))"
    return project(
        aggregate(repeated_lines, ["document", "stretch"], lines=sorted_lines),
        "document",
        sequence="monotonically_increasing_id()",
        start="lines[0].line",
        symbols="lines.symbol",
        chars="lines.chars",
    )


def _find_duplicate_spans(
    sequences: DataFrame, min_lines: int, min_chars: int, min_copies: int
) -> DataFrame:
    """Return the line spans that duplicate an earlier run and meet the removal thresholds.

    Each LCP interval is a repeated run, and every suffix in it but the earliest starts a duplicate.
    """
    suffixes, num_suffixes = sort_suffixes(sequences)
    intervals = lcp_intervals(
        lcp_array(suffixes, sequences), num_suffixes, sorted({1, min_lines})
    )
    positions = sequences.selectExpr("*", "posexplode(chars) AS (pos, size)")
    occurrences = suffixes.join(positions, ["sequence", "pos"]).join(intervals, "rank")
    is_long = f"depth = {min_lines} OR size >= {min_chars}"
    keys = ["depth", "first_rank"]
    location = "struct(document, start + pos AS line)"
    occurrences = stage(
        project(occurrences, *keys, "common", place=location, is_long=is_long)
    )
    runs = aggregate(
        occurrences, keys, earliest="min(place)", run_lines="min(common)", n="count(*)"
    )
    duplicates = skew_join(occurrences, runs.filter("n > 1"), keys).filter(
        "place > earliest"
    )
    return project(
        duplicates.filter(f"is_long OR n >= {min_copies}"),
        document="place.document",
        start="place.line",
        stop=f"place.line + if(run_lines >= {min_lines}, run_lines, 1)",
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each document."""
    window_prefix = "PARTITION BY document ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND"
    flagged = with_columns(
        spans, opens=f"start > max(stop) OVER ({window_prefix} 1 PRECEDING)"
    )
    numbered = with_columns(
        flagged, run=f"count_if(opens) OVER ({window_prefix} CURRENT ROW)"
    )
    return aggregate(
        numbered, ["document", "run"], start="min(start)", stop="max(stop)"
    )


def _remove_spans(docs: DataFrame, spans_col: str) -> DataFrame:
    """Remove the spans in ``spans_col`` from ``text``. Span offsets count only non-blank lines."""
    line_numbers = f"transform({_LINES}, (line, n) -> if({has_word('line')}, n, NULL))"
    run = "struct(worded[cut.start] AS first_line, worded[cut.stop - 1] AS last_line)"
    runs = let(
        f"transform({spans_col}, cut -> {run})", worded=f"array_compact({line_numbers})"
    )
    removed = "flatten(transform(removed_runs, run -> sequence(run.first_line, run.last_line)))"
    retained_lines = f"transform(array_except(sequence(0, size(lines) - 1), {removed}), n -> lines[n])"
    deduplicated_text = let(rf"array_join({retained_lines}, '\n')", lines=_LINES)
    return with_columns(
        with_columns(docs, removed_runs=f"if({spans_col} IS NULL, array(), {runs})"),
        removed_lines=f"bigint(size({removed}))",
        text=f"if({spans_col} IS NULL, text, {deduplicated_text})",
    )
