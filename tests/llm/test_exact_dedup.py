import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfpulse import storage
from shelfpulse.llm import queries
from shelfpulse.llm.exact_dedup import exact_duplicates
from tests.llm.support import run_duckdb_query, write_documents
from tests.support import assert_same_rows, rows_of, create_isolated_session


def collect_duplicate_groups(df):
    rows = df.select("doc_id", "keep_id", "group_size", "kept").collect()
    return sorted(map(tuple, rows), key=lambda row: (row[0] or 0, row[3]))


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "no_documents_dir"])
def test_duplicate_groups_match_sql_oracle(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    expected = run_duckdb_query(queries.EXACT_DEDUP_SQL, data_dir)
    assert_same_rows(rows_of(queries.exact_dedup(spark, data_dir)), expected)


def test_byte_comparison_resolves_hash_collisions_across_batches(cramped, tmp_path):
    write_documents(
        tmp_path / "in/a.parquet", [(1, "cat"), (2, "dog"), (None, "CAT"), (7, "ox")]
    )
    write_documents(
        tmp_path / "in/b.parquet", [(3, "Dog"), (4, "cat"), (5, "eel"), (7, "ox")]
    )
    groups_df = exact_duplicates(
        cramped,
        f"{tmp_path}/in",
        f"{tmp_path}/state",
        1,
        digest=lambda text: bytes([len(text)]),
    )
    assert collect_duplicate_groups(groups_df) == [
        (None, 4, 3, False),
        (1, 4, 3, False),
        (2, 3, 2, False),
        (3, 3, 2, True),
        (4, 4, 3, True),
        (5, 5, 1, True),
        (7, 7, 2, False),
        (7, 7, 2, True),
    ]
    assert (tmp_path / "state/sightings/1").exists()


def test_incremental_run_reads_only_new_files_and_their_anchor_files(spark, tmp_path):
    def run_dedup():
        groups_df = exact_duplicates(
            spark, *dirs, digest=lambda text: bytes([len(text)])
        )
        return [row[:3] for row in collect_duplicate_groups(groups_df)]

    dirs = (f"{tmp_path}/in", f"{tmp_path}/state")
    write_documents(tmp_path / "in/100% anchors é.parquet", [(1, "cat")])
    write_documents(tmp_path / "in/others.parquet", [(2, "horse"), (3, "Horse")])
    assert run_dedup() == [(1, 1, 1), (2, 3, 2), (3, 3, 2)]
    # Corrupt the file so that any attempt to reread it fails.
    (tmp_path / "in/others.parquet").write_bytes(b"no longer Parquet")
    colliding_columns = dict.fromkeys(("digest", "locator", "kept", "entry"), [7, None])
    new_docs = pa.table({"doc_id": [4, 5], "text": ["CAT", "dog"]} | colliding_columns)
    pq.write_table(new_docs, tmp_path / "in/new one.parquet")
    assert run_dedup() == [(1, 4, 2), (2, 3, 2), (3, 3, 2), (4, 4, 2), (5, 5, 1)]


def test_state_recovers_after_failure_and_stores_no_text(spark, tmp_path, monkeypatch):
    source_dir = f"{tmp_path}/in"
    state_dir = f"{tmp_path}/state"
    write_documents(f"{source_dir}/a.parquet", [(5, "Old text"), (6, "other")])
    original_create_text = storage.create_text

    def fail_after_log_write(*args):
        original_create_text(*args)
        raise RuntimeError("stopped before the stream's commit")

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="stopped before"
    ):
        patched.setattr(storage, "create_text", fail_after_log_write)
        exact_duplicates(spark, source_dir, state_dir)
    write_documents(f"{source_dir}/b.parquet", [(9, "OLD TEXT"), (2, "old text")])
    expected = [(2, 9, 3, False), (5, 9, 3, False), (6, 6, 1, True), (9, 9, 3, True)]
    assert (
        collect_duplicate_groups(exact_duplicates(spark, source_dir, state_dir))
        == expected
    )

    occurrences_df = spark.read.parquet(f"{state_dir}/sightings/rows-*")
    anchor_ids = {row.doc_id: row.anchor_id for row in occurrences_df.collect()}
    assert anchor_ids == {2: 5, 5: 5, 6: 6, 9: 5}
    changelogs = list((tmp_path / "state/stream/state").rglob("*.changelog"))
    assert changelogs and not any(
        b"ld text" in file.read_bytes() for file in changelogs
    )


def test_skewed_anchor_join_is_split_across_tasks(spark, tmp_path):
    skew_join_conf = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    rows = [(n, "copied" if n % 11 else f"text {n}") for n in range(6600)]
    for part in range(6):
        write_documents(tmp_path / f"in/{part}.parquet", rows[part::6])
    session = create_isolated_session(spark, skew_join_conf)
    groups_df = exact_duplicates(session, f"{tmp_path}/in", f"{tmp_path}/state")
    assert groups_df.filter("group_size = 6000 AND keep_id = 6599").count() == 6000
    files = (tmp_path / "state/sightings").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) <= 2000
