"""Small file-system checks through Hadoop's FileSystem, so they work on any
store the cluster reads (local disk, HDFS, object storage)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path_and_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path_and_fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _path_and_fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def has_entries(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder holding anything at all."""
    p, fs = _path_and_fs(spark, path)
    return bool(fs.exists(p) and len(fs.listStatus(p)) > 0)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    p, fs = _path_and_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    p, fs = _path_and_fs(spark, path)
    fs.create(p, True).close()


def count_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> int:
    """Data files below ``path``, recursively."""
    p, fs = _path_and_fs(spark, path)
    if not fs.exists(p):
        return 0
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        if it.next().getPath().getName().endswith(suffix):
            n += 1
    return n
