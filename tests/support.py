"""Helpers for building inputs and comparing results."""

import csv
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from shelfpulse.sources.tables import SCHEMAS, get_table_schema

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
ARRIVAL_TIME = datetime(2026, 12, 15, 9)


def create_isolated_session(spark, conf):
    """Create a separate Spark session so its configuration does not leak into other tests."""
    session = spark.newSession()
    for name, value in conf.items():
        session.conf.set(name, str(value))
    return session


def evaluate_expression(spark, expression, inputs, data_type="string"):
    """Evaluate a SQL expression for each input, which is exposed as column ``x``."""
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def write_table(data_dir, table, rows, file_name=None):
    """Write rows (dicts, or tuples in column order) to a single Parquet file."""
    columns = SCHEMAS[table]
    records = [
        r if isinstance(r, dict) else dict(zip(columns, r, strict=True)) for r in rows
    ]
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    path = Path(data_dir) / f"{file_name or table}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def load_table(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def make_files_df(spark, contents, modified_at=ARRIVAL_TIME):
    """Build a ``drop_files`` DataFrame from a mapping of paths to text or bytes."""
    rows = [
        (path, modified_at, content.encode() if isinstance(content, str) else content)
        for path, content in contents.items()
    ]
    return spark.createDataFrame(rows, get_table_schema("drop_files"))


def write_files(root, contents):
    """Write a mapping of paths to text or bytes under ``root``, skipping ``None`` values."""
    for path, content in contents.items():
        if content is not None:
            (root / path).parent.mkdir(parents=True, exist_ok=True)
            (root / path).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
    return root


def read_csv_report(path):
    """Read rows from a CSV file or a directory of CSV files."""
    rows = []
    for part_file in (
        [Path(path)] if Path(path).is_file() else sorted(Path(path).glob("*.csv"))
    ):
        with part_file.open(newline="", encoding="utf-8") as lines:
            rows += csv.DictReader(lines)
    return rows


def rows_of(df):
    return df.toArrow().to_pylist()


def run_duckdb_query(query, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(query)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(actual, expected, ignoring=()):
    """Assert that rows match in any order, counting duplicates, within floating-point tolerance."""
    assert len(actual) == len(expected)
    if not expected:
        return
    assert set(actual[0]) - set(ignoring) == set(expected[0]) - set(ignoring)
    float_columns = {
        c
        for row in (*actual, *expected)
        for c, v in row.items()
        if isinstance(v, float)
    }
    columns = sorted(
        set(expected[0]) - set(ignoring), key=lambda c: (c in float_columns, c)
    )

    def sort_key(row):
        values = (
            round(row[c], 4) if c in float_columns and row[c] is not None else row[c]
            for c in columns
        )
        return [(value is not None, value) for value in values]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in columns
            if not _is_close(actual_row[c], expected_row[c])
        }
        assert not mismatches, f"(got, wanted) {mismatches} in {expected_row}"


def _is_close(left, right):
    if left is None or right is None or not isinstance(left, float):
        return left == right
    return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
