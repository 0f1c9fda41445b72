import pytest

from shelfpulse.llm import bpe
from shelfpulse.llm.queries import vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, SYLLABLES, junk, prose, write_corpus
from tests.support import load_table, create_isolated_session


@pytest.fixture(scope="session")
def spark(spark):
    """Session with few shuffle partitions, as most tables are tiny and the operators iterate."""
    return create_isolated_session(spark, {"spark.sql.shuffle.partitions": 3})


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return {row["doc_id"]: row for row in load_table(sample_dir, "documents")}


@pytest.fixture(scope="session")
def sample_labels(sample_dir):
    return {row["doc_id"]: row["quality"] for row in load_table(sample_dir, "labels")}


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Labelled prose and junk, plus edge-case, duplicate and very long texts with null metadata."""
    languages = list(SYLLABLES)
    rows = [
        (n, prose(n, 60 + n, languages[n % 3]), languages[n % 3], "web")
        for n in range(150)
    ]
    rows += [(n, junk(n), "north", "spam") for n in range(150, 240)]
    labels = [(n, int(n < 150)) for n in range(240)] + [
        (0, 1),
        (300, None),
        (9999, 0),
        (None, 0),
    ]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        rows[0][1],
        rows[0][1].upper(),
        prose(1, 200_000),
        "a b a b a\n\nx\nx\n",
    ]
    rows += [(300 + n, text) for n, text in enumerate(edge_cases)]
    return write_corpus(tmp_path_factory.mktemp("odd"), rows, labels)


@pytest.fixture(scope="session")
def no_documents_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("none"), [])


@pytest.fixture(scope="session")
def vocabulary():
    return bpe.load_ranks(vocabulary_path("tiktoken"))


@pytest.fixture(scope="session")
def codec(vocabulary):
    return vocabulary.codec
