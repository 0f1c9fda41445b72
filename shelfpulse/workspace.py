"""Shared storage for intermediate tables and run outputs.

Everything is written under ``spark.checkpoint.dir``, which is accessible to all executors and
survives executor loss. Each write gets a unique directory, so nothing is overwritten or deleted.
"""

import tempfile
import uuid
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shelfpulse import storage
from shelfpulse.frames import observe_metrics

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_DOUBLE_COLUMN_THRESHOLD = 32


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared directory. Only local mode may fall back to a temporary one."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    if configured_dir := spark.conf.get(SHARED_FOLDER_SETTING, None):
        if not (current_dir or "").startswith(
            storage.qualify_path(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfpulse-"))
    return sc.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def make_unique_path(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, which defaults to the shared directory."""
    return (
        f"{(parent or get_shared_folder(spark)).rstrip('/')}/{make_unique_name(prefix)}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame as a reliable checkpoint, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and return it with aggregate metrics observed in the same pass."""
    observed_df, observation = observe_metrics(df, **metrics)
    return checkpoint(observed_df), observation.get


def create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that disables Parquet dictionary encoding for double columns if there are many.

    These are mostly high-cardinality derived metrics, so dictionary lookups would be wasted.
    """
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    plain_encoded_columns = (
        double_columns if len(double_columns) >= _DOUBLE_COLUMN_THRESHOLD else ()
    )
    return df.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in plain_encoded_columns}
    )


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back.

    Unlike a checkpoint, the result supports column pruning and gives the optimizer accurate size
    statistics.
    """
    spark = df.sparkSession
    path = path or make_unique_path(spark, "stage")
    create_writer(df).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
