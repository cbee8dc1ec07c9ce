"""Spark session setup and performance tuning. Job results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.transitloom.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile larger methods, so above this size Spark falls back from
    # whole-stage codegen to compiling each operator separately.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Most jobs start with the same stages, so let them share entries in the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
    "-Xms3g",
    "-Xmn1g",
)


def local_settings(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return extra settings for local mode, tuned to spread small inputs across all cores."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(_LOCAL_JVM_OPTIONS),
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": str(256 * 1024),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session with ``SETTINGS``, or return the active session."""
    settings = {**SETTINGS, **(overrides or {})}
    return (
        SparkSession.builder.appName("transitloom").config(map=settings).getOrCreate()
    )


def set_defaults(spark: SparkSession, wanted: Mapping[str, str | int]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in wanted if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, wanted[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, wanted: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply the settings that are not already set on the session, and unset them on exit."""
    applied_keys = set_defaults(spark, wanted)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution does not size.

    Uses ``spark.sql.shuffle.partitions``, or the core count if that is unset in local mode.
    """
    key = "spark.sql.shuffle.partitions"
    if is_local(spark) and spark.conf.get(key, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(key))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per task for a single group, such as a trip or a feed's network.

    Larger groups are split across tasks. The value only affects partitioning, never the result.
    """
    return int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))
