import os
from pathlib import Path

import pytest

from shelfpulse.session import build_session
from shelfpulse.sizing import (
    MAX_BROADCAST_ROWS,
    MAX_BUCKET_ROWS,
    MAX_GROUP_ROWS,
    SMALL_INPUT_BYTES,
)
from shelfpulse.sources.tables import SCHEMAS
from tests.support import create_isolated_session, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Session with low size thresholds, so tiny tables use the plans for large, skewed data."""
    limits = {
        SMALL_INPUT_BYTES: -1,
        MAX_GROUP_ROWS: 6,
        MAX_BROADCAST_ROWS: 40,
        MAX_BUCKET_ROWS: 30,
    }
    return create_isolated_session(
        spark, {limit.setting: value for limit, value in limits.items()}
    )


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_table(data_dir, table, [])
    return str(data_dir)
