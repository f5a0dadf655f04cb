"""Spark session defaults and tallydock configuration settings."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Minimum row count for a key to be treated as hot.
MIN_TASK_ROWS = "spark.tallydock.minTaskRows"

# Maximum size of a lookup table that can be broadcast.
MAX_BROADCAST_BYTES = "spark.tallydock.maxBroadcastBytes"

_SETTING_DEFAULTS = {MIN_TASK_ROWS: 10_000, MAX_BROADCAST_BYTES: 32 << 20}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding lets timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load has more stages than the default codegen cache holds, and reruns them for every batch.
    "spark.sql.codegen.cache.maxEntries": "4096",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, listing files on the driver is faster than launching a job, and even small
# shuffles benefit from using all cores.
_LOCAL_DEFAULTS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.hive.gatherFastStats": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Query results do not depend on them."""
    builder = SparkSession.builder.appName("tallydock")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_SESSION_DEFAULTS, **(conf or {})}).getOrCreate()
    if is_local(spark):
        parallelism = str(spark.sparkContext.defaultParallelism)
        for key, value in {SHUFFLE_PARTITIONS: parallelism, **_LOCAL_DEFAULTS}.items():
            spark.conf.set(key, spark.conf.get(key, None) or value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_setting(spark: SparkSession, key: str) -> int:
    """Return a tallydock setting from the session config, or its default if unset."""
    return int(spark.conf.get(key, str(_SETTING_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
