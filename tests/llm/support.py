"""Synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
SYLLABLES = {
    "north": ["sk", "ol", "dre", "fjo", "ny", "vik", "ø", "hal"],
    "south": ["ma", "ri", "ña", "zo", "que", "bu", "cí", "pe"],
    "east": ["ка", "но", "ви", "ре", "до", "шу", "ля", "мы"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 34 ?! --",
    "no break \x1c here and \x85 there",
    "ÉCOLE École école İ ß 日本語 😀 \x00",
    "it's  they'll   'd \n\n x \n",
    "<|endoftext|>",
]


def prose(seed, words=120, language="north", line_words=15):
    """Generate synthetic sentences from the given language's syllables."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    ]
    tokens = [word + "." if rng.random() < 0.1 else word for word in tokens]
    return "\n".join(
        " ".join(tokens[n : n + line_words]) for n in range(0, words, line_words)
    )


def junk(seed, words=120):
    """Generate synthetic low-quality text using one of three corruption patterns."""
    tokens = prose(seed, words).split()
    variants = (
        [w + "###" for w in tokens],
        [w.upper() + "!!" for w in tokens],
        tokens[:3] * (words // 3),
    )
    return " ".join(variants[seed % 3])


def make_docs_df(spark, rows):
    """Build a documents DataFrame from (doc_id, text) tuples or texts, numbered from 0."""
    pairs = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    columns = {
        "doc_id": [pair[0] for pair in pairs],
        "text": [pair[1] for pair in pairs],
    }
    return spark.createDataFrame(
        pa.table(columns, pa.schema(list(DOCUMENTS_SCHEMA)[:2]))
    )


def write_documents(path, rows):
    """Write (doc_id, text, lang, source) tuples to Parquet; lang and source are optional."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row, strict=False)) for row in rows]
    for record in records:
        record["n_chars"] = None if record["text"] is None else len(record["text"])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA), path)


def write_corpus(data_dir, rows, labels=()):
    write_documents(data_dir / "documents.parquet", rows)
    records = [dict(zip(LABELS_SCHEMA.names, label, strict=True)) for label in labels]
    pq.write_table(
        pa.Table.from_pylist(records, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


def collect_by_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def get_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def run_duckdb_query(sql, data_dir, **tables):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        for name, rows in tables.items():
            conn.register(name, pa.Table.from_pylist(rows))
        result = conn.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def reference_line_dedup(texts, min_lines=2, min_chars=40, min_copies=10):
    """Scan texts in order, dropping repeats of line windows and of long or frequent lines."""
    line_counts = Counter(line for text in texts for line in (text or "").split("\n"))
    seen, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        nonblank_indices = [n for n, line in enumerate(lines) if split_words(line)]
        duplicate_positions = set()
        for pos, n in enumerate(nonblank_indices):
            is_long_or_frequent = (
                len(lines[n]) >= min_chars or line_counts[lines[n]] >= min_copies
            )
            for size in {min_lines, 1 if is_long_or_frequent else min_lines}:
                window = tuple(lines[m] for m in nonblank_indices[pos : pos + size])
                if len(window) == size and (size, window) in seen:
                    duplicate_positions.update(range(pos, pos + size))
                seen.add((size, window))
        dropped_indices = {nonblank_indices[pos] for pos in duplicate_positions}
        for pos in duplicate_positions:
            if pos + 1 in duplicate_positions:
                dropped_indices.update(
                    range(nonblank_indices[pos], nonblank_indices[pos + 1])
                )
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in dropped_indices
        )
        results.append(deduped_text if dropped_indices else text)
    return results


def reference_near_dedup(texts_by_id):
    """Cluster by all-pairs shingle Jaccard similarity, labelling components by minimum doc_id."""
    shingles = {}
    for doc_id, text in texts_by_id.items():
        words = split_words(lowercase_ascii(text))
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= 75 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: low if c == high else c for doc_id, c in component_ids.items()
            }
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": c,
            "kept": c == doc_id,
        }
        for doc_id, c in component_ids.items()
    ]


def totals(rows, key_column, value_column):
    sums = Counter()
    for row in rows:
        sums[row[key_column]] += row[value_column]
    return sums
