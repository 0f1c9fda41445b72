"""Byte-range reads of CSV and JSON files must match whole-file reads in every job.

All files are synthetic, and many are deliberately malformed.
"""

import json
import random

import pytest

from shelfpulse.operators import exports, feeds
from shelfpulse.sources import sheets as reading
from shelfpulse.sources.folders import read_folder
from shelfpulse.sources.sheets import IS_LOADABLE, read_sheets
from shelfpulse.sources.vocabulary import DEFAULT_METRIC_ALIASES
from tests.brute_force.parsing import File
from tests.support import ARRIVAL_TIME, rows_of, write_files

# Files whose last row determines how all preceding rows are parsed.
LATE_EVIDENCE = {
    "weekly/performance/points-2026.csv": "ASIN,PPM(Week 5 )(%)\n"
    + "B1,0.5\n" * 40
    + "B2,12",
    "weekly/performance/texts-2026.csv": "ASIN,GV(Week 5 )\n"
    + "B1,1\nB1,1.0\n" * 20
    + "B2,x",
    "weekly/performance/spike-2026.csv": "ASIN,Units,Same\n"
    + "B1,1,0.1\n" * 40
    + "B2,-90,0.1",
    "weekly/performance/long.csv": "ASIN\n" + "B1\n" * 60 + "B2,1\n",
    "historical/dated.csv": "ASIN,Date\n" + "B1,soon\n" * 30 + "B2,2026-01-05\n",
    "historical/latin.csv": "ASIN;Title\n".encode()
    + 'B1;"é; ""x"""\n'.encode() * 20
    + b"B2;\xe9",
    "historical/marked.csv": b'\xef\xbb\xbf"a\nb",c\n' + b"x\n" * 60 + b"\xe9",
    "historical/keys.json": '{"SKU": "s", "ASIN": "B1"}\n' * 20
    + '{"CCOGS": 2, "ASIN": "B2"}',
    "historical/latin.json": b"["
    + '{"ASIN": "é"},'.encode() * 20
    + b'{"ASIN": "\xe9"}]',
    "historical/open.json": "[" + '{"ASIN": "B1"},' * 20 + '{"ASIN": "B2"}',
}


@pytest.mark.parametrize("part_bytes", [1, 7])
def test_csv_splits_on_record_boundaries_with_random_quotes_and_newlines(
    spark, tmp_path, part_bytes
):
    rng = random.Random(part_bytes)
    tokens = ['"', '"', '""', ",", ";", "\n", "\n", "\r\n", "\r", "a", "é", ',"\n"']
    headers = ["a,b,c,d,e,f\n", '﻿\n\r\n"a;\n";;;;\n', '﻿"",,,,,"\n\n"\n', ""]
    contents = {
        f"{n}.csv": (rng.choice(headers) + "".join(rng.choices(tokens, k=24))).encode()
        + rng.choice([b"", b"", b"", b"\xe9"])
        for n in range(150)
    }
    assert_splits_preserve_records(spark, tmp_path, contents, part_bytes)


@pytest.mark.parametrize("part_bytes", [1, 11])
def test_json_splits_on_object_boundaries_with_random_braces_and_escapes(
    spark, tmp_path, part_bytes
):
    rng = random.Random(part_bytes)

    def make_string():
        return "".join(rng.choices(['"', "\\", "{", "},{", "\n", "é", "日", "a"], k=3))

    def make_json_content():
        keys = ["a", "b", make_string()]
        whitespace = rng.choice(["", " ", "\r\n"])
        values = [make_string(), make_string(), 1.5, None, True]
        items = (
            {key: rng.choice(values) for key in rng.sample(keys, n % 3)}
            for n in range(5)
        )
        objects = [json.dumps(item, ensure_ascii=False) for item in items]
        body = rng.choice(
            [
                f"{whitespace}[{whitespace}{f',{whitespace}'.join(objects)}]{whitespace}",
                "\n".join(objects),
            ]
        )
        payload = (rng.choice(["", "", "﻿"]) + body).encode()
        # In half of the files, delete, replace or insert one byte, usually next to a brace.
        brace_offsets = [offset for offset, byte in enumerate(payload) if byte in b"{}"]
        offset = max(rng.choice(brace_offsets) + rng.choice([-1, 0, 1, 3]), 0)
        replacement = rng.choice([b"", b",", b'"', b"\\", b"\n", b"{", b"]", b"\xe9"])
        return rng.choice(
            [
                payload,
                payload[:offset] + replacement + payload[offset + rng.randint(0, 1) :],
            ]
        )

    contents = {f"{n}.json": make_json_content() for n in range(150)}
    assert_splits_preserve_records(spark, tmp_path, contents, part_bytes)


def assert_splits_preserve_records(spark, root, contents, part_bytes):
    sheets_df = read_sheets(read_folder(spark, write_files(root, contents), part_bytes))
    actual = dict.fromkeys(contents)
    for split in sorted(
        rows_of(sheets_df.filter("is_sound")), key=lambda split: split["part_no"]
    ):
        records = actual[split["file_path"]] = actual[split["file_path"]] or [
            split["headers"]
        ]
        assert (split["headers"], split["rows_before"]) == (
            records[0],
            len(records) - 1,
        )
        records += [row + [""] * (len(records[0]) - len(row)) for row in split["rows"]]
    files = [File(path, ARRIVAL_TIME, content) for path, content in contents.items()]
    assert 30 < sum(file.is_sound for file in files) < 120
    assert actual == {
        f.file_path: [f.headers, *f.rows] if f.is_sound else None for f in files
    }


def test_single_line_json_array_is_read_in_parallel_and_preserves_types(
    spark, tmp_path
):
    items = [
        {"id": f'}},{{"{n}', "n" if n < 9_000 else "late": n} for n in range(10_000)
    ]
    root = write_files(tmp_path, {"big.json": json.dumps(items)})
    scalars_df = reading.read_json_scalars(read_folder(spark, root, part_bytes=30_000))
    assert scalars_df.count() > 10
    values = reading.extract_json_values(scalars_df).drop("file_path").collect()
    actual = {
        (row_no, key): number if text is None else text
        for row_no, key, text, number in values
    }
    assert actual == {
        (n, key): item[key] for n, item in enumerate(items, 1) for key in item
    }


def test_csv_with_quoted_newlines_is_read_in_parallel(spark, tmp_path):
    titles = [
        f'line one\nB{n},"two"\n' if n % 3 else f'{n}" wide' for n in range(30_000)
    ]
    quoted_titles = (
        '"' + t.replace('"', '""') + '"' if "\n" in t else t for t in titles
    )
    content = "ASIN,Title\n" + "".join(
        f"B{n},{title}\n" for n, title in enumerate(quoted_titles)
    )
    root = write_files(tmp_path, {"big.csv": content})
    sheets_df = read_sheets(read_folder(spark, root / "big.csv", part_bytes=50_000))
    assert sheets_df.count() == -(-len(content) // 50_000)
    assert len(sheets_df.inputFiles()) > min(spark.sparkContext.defaultParallelism, 4)
    cells = rows_of(
        reading.explode_sheet_cells(sheets_df).filter("raw_header = 'Title'")
    )
    assert {cell["row_no"]: cell["raw_value"] for cell in cells} == dict(
        enumerate(titles, 1)
    )


def test_file_modified_after_listing_is_rejected_as_unreadable(spark, tmp_path):
    files_df = read_folder(
        spark, write_files(tmp_path, {"a.csv": "x\n1\n2\n3\n"}), part_bytes=2
    )
    write_files(tmp_path, {"a.csv": "y\n4\n"})
    assert reading.get_rejected_files(read_sheets(files_df), "is_sound").collect() == [
        ("a.csv", "unreadable")
    ]
