"""Helpers for the cluster's shared file system, including scratch space for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallydock.session import configured, is_local

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` exists. Supports any file system that Spark can read."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.exists(path)


def count_entries(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in ``folder`` that match a glob pattern; 0 if the folder does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return 0
    return len(
        file_system.listStatus(
            path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
    )


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of ``folder``, including the file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).toString()


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the percent-encoded URI of ``folder``, which prefixes the URIs of its files."""
    _, path = _resolve_hadoop_path(spark, qualify_path(spark, folder))
    return path.toUri().toString().rstrip("/")


def write_bytes(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Write a small file to any file system that Spark can write to. Fails if the file exists."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder that all executors share. It is deleted on application exit."""
    folder = (
        f"{_get_scratch_root(spark).rstrip('/')}/tallydock-{label}-{uuid.uuid4().hex}"
    )
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return file_system.makeQualified(path).toString()


class Spool:
    """A reusable scratch folder that materializes one DataFrame at a time in loops and streams."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = create_scratch_folder(spark, label)

    def hold(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet, overwriting the previous contents, and read it back.

        The result has no lineage, survives executor loss and gives the planner size statistics.
        """
        df.write.mode("overwrite").parquet(self._folder)
        return self._spark.read.schema(df.schema).parquet(self._folder)

    def release(self) -> None:
        """Delete the materialized data. DataFrames that read it must not be used afterwards."""
        file_system, path = _resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)


class Workspace:
    """Context manager for a job's intermediate results, which are deleted on exit.

    Each step's shuffle files are cleaned up as soon as the step is materialized, so peak shuffle
    disk usage is that of the largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark, self._purpose = spark, label
        self._spools: list[Spool] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for spool in self._spools:
            spool.release()

    def spool(self) -> Spool:
        """Create a spool that is released when the workspace exits."""
        self._spools.append(Spool(self._spark, self._purpose))
        return self._spools[-1]

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result that is valid only inside the ``with`` block."""
        with configured(self._spark, _SHUFFLE_CLEANUP_CONF):
            return self.spool().hold(df)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a result that remains valid after the ``with`` block exits."""
        with configured(self._spark, _SHUFFLE_CLEANUP_CONF):
            return materialize(df, self._purpose)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in a dedicated :class:`Spool` so that it is computed only once."""
    return Spool(df.sparkSession, label).hold(df)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallydock-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, folder: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, for which PySpark has no wrapper."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
