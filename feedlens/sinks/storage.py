"""Location checks through Hadoop's FileSystem API, so they work on any store Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _fs_path(spark, location)
    return bool(fs.exists(path))


def make_dirs(spark: SparkSession, location: str) -> None:
    fs, path = _fs_path(spark, location)
    fs.mkdirs(path)


def children(spark: SparkSession, location: str) -> list[str]:
    """Names in a folder; none if it is absent."""
    fs, path = _fs_path(spark, location)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(path)) if fs.exists(path) else []
