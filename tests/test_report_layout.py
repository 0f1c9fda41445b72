"""Wide report rows are processed efficiently and without data changes. All data is synthetic."""

from collections import Counter
from dataclasses import replace

import pytest

from shelfpulse import frames, session, sizing
from shelfpulse.sources.tables import read_table
from shelfpulse.streaming import review
from tests.support import (
    assert_same_rows,
    rows_of,
    create_isolated_session,
    write_table,
)


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session in which every shuffle partition exceeds the advisory partition size."""
    settings = {
        sizing.SMALL_INPUT_BYTES.setting: -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    return create_isolated_session(spark, settings)


def test_range_repartition_balances_skewed_keys_and_preserves_rows(splitting):
    df = frames.project(
        splitting.range(40_000),
        "id",
        day="if(id % 2 = 0, NULL, date_add(DATE'2026-01-05', int(id % 3)))",
        seller="if(id % 2 = 0, NULL, string(nullif(id % 11, 0)))",
    )
    repartitioned_df = sizing.repartition_by_period_range(
        df, "day", "seller", split_by="id"
    )
    rows = repartitioned_df.selectExpr("*", "spark_partition_id()").collect()
    assert sorted(row[:-1] for row in rows) == sorted(df.collect())
    partition_sizes = Counter(row[-1] for row in rows)
    assert len(partition_sizes) == splitting.sparkContext.defaultParallelism
    assert max(partition_sizes.values()) < 1.3 * len(rows) / len(partition_sizes)
    assert len({row[1:] for row in rows}) < len({row[1:-1] for row in rows}) + len(
        partition_sizes
    )
    assert sizing.repartition_by_period_range(
        df.limit(0), "day", "seller", split_by="id"
    ).isEmpty()


def test_transform_columns_restores_struct_packed_columns_in_order(spark):
    def transform(df):
        return frames.with_columns(
            df, v="v + 1", total="sum(v) OVER (PARTITION BY id % 2)"
        )

    input_df = spark.range(6).selectExpr(
        "string(id) AS `a.b`", "id", "nullif(id, 3) AS gap", "id AS v"
    )
    result_df = frames.transform_columns(input_df, ["id", "v"], transform)
    assert result_df.dtypes == transform(input_df).dtypes
    assert_same_rows(rows_of(result_df), rows_of(transform(input_df)))


def test_row_hash_changes_when_value_moves_to_another_column(spark):
    pairs = [
        (1.0, None),
        (None, 1.0),
        (None, None),
        (0.0, None),
        (1.0, 1.0),
        (1.0, 1.0),
    ]
    df = spark.createDataFrame(pairs, "a double, b double")
    assert df.selectExpr(review._row_hash_sql(df.columns)).distinct().count() == len(
        set(pairs)
    )


@pytest.mark.parametrize(("own", "meanwhile"), [(None, "8000"), ("9000", "9000")])
def test_codegen_method_limit_is_restored_on_exit(spark, own, meanwhile):
    config_key = session.METHOD_LIMIT_SETTING
    isolated_session = spark.newSession()
    isolated_session.conf.unset(config_key)
    if own:
        isolated_session.conf.set(config_key, own)
    with session.compilable_code(isolated_session):
        assert isolated_session.conf.get(config_key) == meanwhile
    assert isolated_session.conf.get(config_key, None) == own
