"""Scratch storage for intermediate results on the cluster's shared file system.

Intermediate results that are reused are materialized as Parquet. This protects them against
executor loss, truncates their lineage, and gives the planner accurate size statistics.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to scratch Parquet files and return a DataFrame that reads them."""
    spark = rows.sparkSession
    path = scratch_folder(spark, label)
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_paths.pop(df, None):
            remove_run_owned_folder(df.sparkSession, folder)


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each job, for steps that write out their results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder that is cleaned up when the application exits."""
    return f"{_create_run_folder(spark, _get_shared_folder(spark))}/{label}-{uuid.uuid4().hex}"


def list_names_descending(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> Iterator[str]:
    """List the names in ``folder`` that match the glob ``pattern``, in descending order.

    The result is empty if the folder does not exist.
    """
    file_system, glob_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    sorted_statuses = file_system.globStatus(glob_path)
    return (status.getPath().getName() for status in reversed(sorted_statuses))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists, on any file system that Spark can read."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def stored_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    return (
        file_system.getContentSummary(path).getLength()
        if file_system.exists(path)
        else 0
    )


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.create(path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    file_system, path = _get_fs_and_path(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        _get_fs_and_path(spark, source)[1], path
    ):
        raise OSError(f"could not move {source} to {target}")


def remove_run_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. The caller must have created it during this run."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.delete(path, True)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellwave-"))
    return sc.getCheckpointDir()


@functools.lru_cache(maxsize=16)
def _create_run_folder(spark: SparkSession, shared: str) -> str:
    """Create a per-run folder that is deleted on exit."""
    folder = f"{shared}/cellwave-{uuid.uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    path = path_class(location)
    return path.getFileSystem(hadoop_conf), path


@functools.lru_cache(maxsize=16)
def _get_hadoop_handles(spark: SparkSession) -> tuple[JavaClass, JavaObject]:
    """Return the Hadoop ``Path`` class and configuration.

    Cached because the Py4J lookup is slower than most file operations.
    """
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()
