"""SparkSession builder and recommended settings for shelfpulse jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reviews have wide query plans: keep their generated code JIT-compilable and cached, and
    # reduce the overhead of debug info and plan descriptions.
    METHOD_LIMIT_SETTING: "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("shelfpulse")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | dict(settings or {})).getOrCreate()


@contextmanager
def compilable_code(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the size of generated methods, unless the session already sets a limit.

    The JVM does not JIT-compile methods over 8000 bytes, and wide rows produce such methods.
    """
    was_unset = spark.conf.get(METHOD_LIMIT_SETTING, None) is None
    if was_unset:
        spark.conf.set(METHOD_LIMIT_SETTING, RECOMMENDED_SETTINGS[METHOD_LIMIT_SETTING])
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(METHOD_LIMIT_SETTING)
