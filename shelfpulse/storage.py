"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import re
import uuid
from urllib.parse import quote

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

from shelfpulse.functions.filenames import safe_folder_name

_CHECKSUMMED = "org.apache.hadoop.fs.ChecksumFileSystem"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(path: str) -> str:
    """Convert a qualified path to a ``pyarrow.fs`` URI, for Python tasks that access files."""
    return quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def encode_folder_name(spark: SparkSession, name: str) -> str:
    """Encode any string as a safe, collision-free folder name."""
    return spark.sql(f"SELECT {safe_folder_name(':name')}", {"name": name}).first()[0]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a small text file, raising if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = _make_temp_path(hadoop_path)
    stream = fs.create(temp_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Atomically replace ``target`` with a copy of ``source``, raising if ``target`` is a folder.

    No checksum sidecar file is written, since it would make the target unreadable after a manual edit.
    """
    source_fs, source_path = _resolve_hadoop_path(spark, source)
    target_fs, target_path = _resolve_hadoop_path(spark, target)
    if target_fs.isDirectory(target_path):
        raise IsADirectoryError(target)
    gateway = spark.sparkContext._gateway
    hadoop = spark._jvm.org.apache.hadoop
    if is_instance_of(gateway, target_fs, _CHECKSUMMED):
        target_fs = target_fs.getRawFileSystem()
    temp_path = _make_temp_path(target_path)
    hadoop.io.IOUtils.copyBytes(
        source_fs.open(source_path), target_fs.create(temp_path), 1 << 16, True
    )
    if not target_fs.rename(temp_path, target_path):
        # File systems such as HDFS need an explicit OVERWRITE to rename onto an existing file.
        options = gateway.new_array(hadoop.fs.Options.Rename, 1)
        options[0] = hadoop.fs.Options.Rename.OVERWRITE
        file_context = hadoop.fs.FileContext.getFileContext(
            target_fs.getUri(), target_fs.getConf()
        )
        file_context.rename(temp_path, target_path, options)


def _make_temp_path(hadoop_path: JavaObject) -> JavaObject:
    return hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
