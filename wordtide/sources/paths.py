"""File-system checks through the session's Hadoop configuration, so the same
code works for local paths and cluster storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` as an absolute path in its file system, without the system's name."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def partition_values(spark: SparkSession, path: str, key: str) -> list[int]:
    """Integer values of the ``key=value`` folders directly under ``path``
    whose write completed (they hold a _SUCCESS marker)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    values = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(key + "="):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                values.append(int(name[len(key) + 1:]))
    return sorted(values)


def remove(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` recursively; callers pass only folders they wrote."""
    fs, hpath = _fs(spark, path)
    return bool(fs.delete(hpath, True))


def remove_if_empty(spark: SparkSession, path: str) -> bool:
    """Delete the folder ``path`` when it holds nothing."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath) and len(fs.listStatus(hpath)) == 0:
        return bool(fs.delete(hpath, False))
    return False
