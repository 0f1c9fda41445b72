"""Exact deduplication of a growing document directory using stateful streaming.

The stream keeps one RocksDB state entry per digest, with no watermark and therefore no eviction.
Each entry holds the id and locator (file and row) of the *anchor*, the first document seen with
that digest. The stream never stores or shuffles text. Later documents with a known digest are
duplicate candidates. Candidates and their anchors are fetched by locator and compared byte for
byte, so a hash collision never merges different documents.
"""

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shelfpulse import storage
from shelfpulse.frames import aggregate, with_columns, project, union_sources
from shelfpulse.functions.sql import texts
from shelfpulse.llm.blocks import as_bytes, with_computed_columns
from shelfpulse.llm.distributed import salted_join, skew_join
from shelfpulse.sizing import join_group_aggregates
from shelfpulse.workspace import make_unique_path, stage

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LOCATOR = "struct(_metadata.file_path AS file, _metadata.row_index AS row)"
_LOCATOR_TYPE = "struct<file: string, row: bigint>"
_LOG_SCHEMAS = {
    "sightings": f"doc_id bigint, digest binary, locator {_LOCATOR_TYPE}, "
    f"anchor_id bigint, anchor {_LOCATOR_TYPE}",
    "collisions": f"locator {_LOCATOR_TYPE}, content binary",
}
_STATE_STORE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.boundedMemoryUsage": "true",
    "rocksdb.maxMemoryUsageMB": "128",
    "rocksdb.allowFAllocate": "false",
}


def sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def exact_duplicates(
    spark: SparkSession,
    source: str,
    state_dir: str,
    batch_bytes: int = 256 << 30,
    digest: Callable[[bytes], bytes] = sha256,
) -> DataFrame:
    """Ingest new Parquet files from ``source`` and group duplicates across all ingested documents.

    ``source`` is a directory or glob whose files must not be moved or deleted. ``state_dir`` must
    be accessible to all executors. Later calls with the same ``state_dir`` ingest only new files,
    including after a failure.

    Texts are duplicates if they match after ASCII lowercasing; the row with the largest id is kept.
    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Null text is treated as empty and null ids sort first. Exactly one of any identical rows is
    kept. Texts are never truncated and other columns are not read. Empty input returns no rows.
    """
    digest_log, collision_log = (
        _BatchLog(spark, state_dir, name) for name in _LOG_SCHEMAS
    )
    _ingest_stream(
        _read_digest_stream(spark, source, batch_bytes, digest), digest_log, state_dir
    )
    if digest_log.last_batch > collision_log.last_batch:
        # Check the whole backlog at once to avoid rereading old anchor files for every batch.
        candidates = digest_log.read(after=collision_log.last_batch).filter(
            "locator != anchor"
        )
        collision_log.append(
            digest_log.last_batch, _find_hash_collisions(candidates, source)
        )
    return _group_duplicates(
        digest_log.read().join(collision_log.read(), "locator", "left")
    )


class _BatchLog:
    """Append-only batch log. A batch is committed once a marker file points to its full output."""

    def __init__(self, spark: SparkSession, state_dir: str, name: str):
        self._spark = spark
        self._schema = _LOG_SCHEMAS[name]
        self._folder = f"{state_dir}/{name}"

    def _batches(self) -> list[int]:
        return [
            int(name)
            for name in storage.list_names(self._spark, self._folder)
            if name.isdigit()
        ]

    @property
    def last_batch(self) -> int:
        return max(self._batches(), default=-1)

    def append(self, batch_id: int, df: DataFrame) -> None:
        path = make_unique_path(self._spark, "rows", self._folder)
        df.write.parquet(path)
        storage.create_text(self._spark, f"{self._folder}/{batch_id}", path)

    def read(self, after: int = -1) -> DataFrame:
        markers = (
            f"{self._folder}/{batch_id}"
            for batch_id in self._batches()
            if batch_id > after
        )
        paths = [storage.read_text(self._spark, marker) for marker in markers]
        return self._spark.read.schema(self._schema).parquet(*paths)


def _read_digest_stream(
    spark: SparkSession, source: str, batch_bytes: int, digest: Callable
) -> DataFrame:
    def compute_digests(block: pa.Array) -> dict:
        return {
            "digest": pa.array(
                map(digest, as_bytes(pc.ascii_lower(block))), pa.binary()
            )
        }

    reader = spark.readStream.schema(_DOCUMENT_SCHEMA)
    docs = reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d").parquet(
        source
    )
    with_locator = project(docs, "doc_id", "text", locator=_LOCATOR)
    return with_computed_columns(
        with_locator, compute_digests, {"digest": "binary"}
    ).drop("text")


def _ingest_stream(digest_stream: DataFrame, log: _BatchLog, state_dir: str) -> None:
    """Process all available input and log each document with its anchor from the state store."""
    spark = digest_stream.sparkSession
    # Partial aggregation leaves one row per digest per task, so hot keys don't skew the shuffle.
    timestamped = with_columns(digest_stream, seen_at="current_timestamp()")
    first_seen = aggregate(
        timestamped, ["digest"], entry="min(struct(seen_at, doc_id, locator))"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate replayed batches too, because evaluating a batch is what commits its state.
        batch_df.write.parquet(batch_path := make_unique_path(spark, "batch"))
        if batch_id > log.last_batch:
            # Use the outer session: the stream's session has no AQE to split a skewed join.
            rows = spark.read.schema(batch_df.schema).parquet(batch_path)
            updates = rows.filter("entry IS NOT NULL")
            anchors = project(
                updates, "digest", anchor_id="entry.doc_id", anchor="entry.locator"
            )
            log.append(
                batch_id,
                rows.filter("entry IS NULL").drop("entry").join(anchors, "digest"),
            )

    writer = (
        union_sources(digest_stream, first_seen)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
    )
    writer = writer.option("checkpointLocation", f"{state_dir}/stream")
    with _state_store_defaults(spark):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default any unset state store configs so a query can copy them at startup."""
    settings = {
        f"spark.sql.streaming.stateStore.{k}": v
        for k, v in _STATE_STORE_SETTINGS.items()
    }
    missing = [name for name in settings if spark.conf.get(name, None) is None]
    for name in missing:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)


def _find_hash_collisions(candidates: DataFrame, source: str) -> DataFrame:
    """Return the locator and normalised bytes of candidates whose text differs from their anchor's.

    Only files containing a candidate or its anchor are opened. Their paths are collected to the
    driver, but that list is no larger than Spark's own file listing for the source.
    """

    def normalise_text(block: pa.Array) -> dict:
        return {"content": pc.ascii_lower(block).cast(pa.binary())}

    files = (
        project(candidates, file="explode(array(locator.file, anchor.file))")
        .distinct()
        .collect()
    )
    file_filter = (
        f"_metadata.file_path IN ({texts(row.file for row in files) or 'NULL'})"
    )
    docs = (
        candidates.sparkSession.read.schema(_DOCUMENT_SCHEMA)
        .parquet(source)
        .filter(file_filter)
    )
    locators = project(candidates, locator="explode(array(locator, anchor))").distinct()
    fetched = join_group_aggregates(
        project(docs, "text", locator=_LOCATOR), locators, ["locator"], "left_semi"
    )
    contents = stage(
        with_computed_columns(fetched, normalise_text, {"content": "binary"}).drop(
            "text"
        )
    )
    anchor_contents = project(contents, anchor="locator", original="content")
    candidate_contents = candidates.select("locator", "anchor").join(
        contents, "locator"
    )
    pairs = salted_join(
        candidate_contents, anchor_contents, ["anchor"], "locator", "left"
    )
    return pairs.filter("NOT content <=> original").select("locator", "content")


def _group_duplicates(doc_digests: DataFrame) -> DataFrame:
    """Group documents by digest and ``content``, which is null except for hash collisions."""
    members = project(
        doc_digests,
        text_key="struct(digest, content)",
        member="struct(doc_id, locator)",
    )
    groups = aggregate(
        members, ["text_key"], keeper="max(member)", group_size="count(*)"
    )
    return project(
        skew_join(members, groups, ["text_key"]),
        doc_id="member.doc_id",
        keep_id="keeper.doc_id",
        group_size="group_size",
        kept="member = keeper",
        digest="text_key.digest",
    )
