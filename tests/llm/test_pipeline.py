import numpy as np
import pyarrow as pa

import corpus_pipeline
from shelfpulse.frames import with_columns
from shelfpulse.llm.queries import read_documents
from shelfpulse.workspace import stage
from tests.llm.support import (
    SYLLABLES,
    junk,
    reference_near_dedup,
    prose,
    reference_line_dedup,
    write_corpus,
)
from tests.support import rows_of


def run_each_stage(spark, docs, data_dir):
    input_dtypes, outputs = docs.dtypes, []
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, data_dir))
        outputs.append(rows_of(docs.orderBy("doc_id")))
    return outputs


def texts_of(rows):
    return {row["doc_id"]: row["text"] for row in rows}


def unpack_documents(chunks, codec):
    tokens_by_doc = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        tokens_by_doc[chunk["doc_id"]] = (
            tokens_by_doc.get(chunk["doc_id"], b"") + chunk["token_ids"]
        )
    decoded = codec.decode(
        pa.array(
            [token_ids[:-4] for token_ids in tokens_by_doc.values()], pa.large_binary()
        )
    )
    return dict(zip(tokens_by_doc, decoded.cast(pa.string()).to_pylist(), strict=True))


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_dir, sample_labels, codec
):
    outputs = run_each_stage(spark, read_documents(spark, sample_dir), sample_dir)
    quality_filtered, lang_filtered, line_deduped, near_deduped = map(
        texts_of, outputs[:4]
    )
    assert (
        np.mean(
            [(n in quality_filtered) == quality for n, quality in sample_labels.items()]
        )
        >= 0.98
    )
    assert lang_filtered.items() <= quality_filtered.items() and len(
        lang_filtered
    ) >= 0.99 * len(quality_filtered)
    expected = zip(
        lang_filtered, reference_line_dedup(lang_filtered.values()), strict=True
    )
    assert line_deduped == {n: text for n, text in expected if text.strip()}
    assert all(row["n_chars"] == len(row["text"]) for row in outputs[2])
    assert list(near_deduped) == [
        row["doc_id"] for row in reference_near_dedup(line_deduped) if row["kept"]
    ]
    assert unpack_documents(outputs[4], codec) == near_deduped


def test_handles_injected_defects_edge_case_rows_and_column_collisions(
    spark, codec, tmp_path
):
    languages = list(SYLLABLES)
    rows = [
        (n, prose(n, 60 + n, languages[n % 3]), languages[n % 3]) for n in range(150)
    ]
    rows += [(n, junk(n), "north") for n in range(150, 240)]
    letters_to_digits = str.maketrans(
        dict(zip("skoldrefjnyviøha", "0123456789012345", strict=True))
    )
    rows += [(n, prose(n).translate(letters_to_digits)) for n in range(240, 270)]
    labels = [(n, int(not 150 <= n < 240)) for n in range(270)]
    first_lines = "\n".join(rows[0][1].split("\n")[:4])
    rows += [
        (300, rows[3][1]),
        (301, prose(6, 66, line_words=11)),
        (302, f"{prose(302)}\n{first_lines}"),
        (303, None),
        (304, ""),
        rows[9],
        (None, prose(305)),
        (306, prose(306, 4000)),
    ]
    data_dir = write_corpus(tmp_path, rows, labels)
    colliding_columns = [
        "given",
        "quality_score",
        "lang_pred",
        "removed_lines",
        "document",
    ]
    docs = with_columns(
        read_documents(spark, data_dir), **dict.fromkeys(colliding_columns, "7")
    )
    outputs = run_each_stage(spark, docs, data_dir)
    ids_by_stage = [
        {row[0] for row in rows},
        *(set(texts_of(output)) for output in outputs[:4]),
    ]
    dropped_ids = [
        before - after
        for before, after in zip(ids_by_stage, ids_by_stage[1:], strict=False)
    ]
    assert dropped_ids == [
        {*range(150, 240), 303, 304},
        set(range(240, 270)),
        {300},
        {301},
    ]
    assert len(outputs[3]) == len(ids_by_stage[4]) and texts_of(outputs[3])[
        302
    ] == prose(302)
    assert all(row[name] == 7 for row in outputs[3] for name in colliding_columns)
    assert unpack_documents(outputs[4], codec) == texts_of(outputs[3])


def test_retains_edge_case_and_long_texts_when_labels_are_missing(
    spark, codec, tmp_path, caplog
):
    long_text = prose(1, 150_000, line_words=5000)
    texts = [
        None,
        "",
        " ",
        junk(0),
        long_text,
        prose(2),
        prose(2),
        long_text.replace("\n", " ") + " more",
    ]
    data_dir = write_corpus(tmp_path, list(enumerate(texts)), labels=[(3, 0)])
    outputs = run_each_stage(spark, read_documents(spark, data_dir), data_dir)
    assert [len(output) for output in outputs[:4]] == [8, 8, 7, 6]
    assert unpack_documents(outputs[4], codec) == {
        n: text or "" for n, text in enumerate(texts[:6])
    }
    assert (
        "labels are lacking" in caplog.text
        and "no document has a language" in caplog.text
    )


def test_empty_corpus(spark, no_documents_dir):
    assert corpus_pipeline.run(spark, no_documents_dir).count() == 0
