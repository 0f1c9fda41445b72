import base64
import hashlib
import json
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfpulse.frames import with_columns
from shelfpulse.llm import bpe, queries
from shelfpulse.llm.bpe_codec import ID_TYPE, SPLIT_PATTERN
from shelfpulse.llm.perfect_hash import PerfectHash
from tests.llm.support import make_docs_df, prose
from tests.support import assert_same_rows, load_table, rows_of

FRAGMENTS = [
    *" \n\t\r\x1c\x85  　'aé7.=日😀€«",
    "  ",
    "'s",
    "'ll",
    "the",
    " the",
    "ing",
]


def load_tiktoken_encoding(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_to_lists(codec, texts):
    rows = codec.encode(pa.array(texts, pa.large_string())).to_pylist()
    return [np.frombuffer(ids, ID_TYPE).tolist() for ids in rows]


@pytest.fixture(scope="module")
def library():
    return load_tiktoken_encoding(queries.vocabulary_path("tiktoken"))


@pytest.mark.parametrize("count", [1, 2, 3, 1000, 30_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.arange(count, dtype=np.uint64) * 3 << 20
    table = PerfectHash(keys, np.arange(count))
    assert sorted(table.slots(keys)) == list(range(count))
    assert table.get(keys, -1).tolist() == list(range(count))
    assert set(table.get(keys + 1, -1)) == {-1}


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1)
)
def test_token_ids_match_tiktoken(codec, library, texts):
    assert encode_to_lists(codec, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_unicode_splitting_matches_reference_tokenizers(codec, library):
    # A symbol shares a pre-token with the apostrophe; after a letter or digit, 's is a contraction.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0x40000, 0x110000, 97),
    ]
    texts = [
        "".join(f"a{chr(code)}'s " for code in batch)
        for batch in batched(code_points, 2000)
    ]
    ids = encode_to_lists(codec, texts)
    assert ids == library.encode_ordinary_batch(texts)
    tokenizer = Tokenizer.from_file(queries.vocabulary_path("json"))
    assert ids == [
        row.ids for row in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_matches_tiktoken_across_pre_token_lengths_and_merge_ties(name):
    path = Path(queries.vocabulary_path("tiktoken")).with_name(name)
    long_word = "".join(prose(3, 2000).replace(".", "").split())
    texts = [
        text[:n] for n in [*range(140), 5000] for text in ("a" * n, "=-" * n, long_word)
    ]
    expected = load_tiktoken_encoding(path).encode_ordinary_batch(texts)
    assert encode_to_lists(bpe.load_ranks(path).codec, texts) == expected


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "no_documents_dir"])
def test_corpus_round_trip_is_lossless(spark, library, tables, request):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for doc in load_table(data_dir, "documents"):
        text = doc["text"] or ""
        ids = np.array(library.encode_ordinary(text), ID_TYPE)
        expected.append(
            {
                "doc_id": doc["doc_id"],
                "n_tokens": len(ids),
                "ids_sha256": hashlib.sha256(ids).hexdigest(),
                "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
            }
        )
    assert_same_rows(rows_of(queries.bpe_round_trip(spark, data_dir)), expected)


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark, vocabulary):
    docs = with_columns(
        make_docs_df(spark, [(None, "Hello")] * 2), n_tokens="'old'", computed="5"
    )
    rows = rows_of(bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary))
    assert [
        (r["doc_id"], r["n_tokens"], r["computed"], r["decoded"]) for r in rows
    ] == 2 * [(None, 1, 5, b"Hello")]


def test_rejects_out_of_vocabulary_ids_and_unsupported_tokenizers(codec, tmp_path):
    with pytest.raises(ValueError, match="not ids of this vocabulary"):
        codec.decode(
            pa.array([np.array([1, 60_000], ID_TYPE).tobytes()], pa.large_binary())
        )
    (tmp_path / "words.json").write_text(
        json.dumps({"model": {}, "pre_tokenizer": None})
    )
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.load_tokenizer_json(tmp_path / "words.json")
