"""Path and file system utilities for any Hadoop-compatible file system."""

import re

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, url_decode, when


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, for readers that treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_filesystem_and_path(
    spark_context: SparkContext, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark_context._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark_context._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = get_filesystem_and_path(spark.sparkContext, path)
    return file_system.exists(hadoop_path)


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark.sparkContext, path)
    file_system.mkdirs(hadoop_path)


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total size in bytes and latest modification time (epoch ms) of a file or a directory's files."""
    file_system, hadoop_path = get_filesystem_and_path(spark.sparkContext, path)
    file_stats = [
        (status.getLen(), status.getModificationTime())
        for status in file_system.listStatus(hadoop_path)
    ]
    return sum(size for size, _ in file_stats), max(
        (mtime for _, mtime in file_stats), default=0
    )


def get_directory_size(spark: SparkSession, directory: str) -> int:
    """Return the total size of a directory in bytes, including subdirectories."""
    file_system, hadoop_path = get_filesystem_and_path(spark.sparkContext, directory)
    return file_system.getContentSummary(hadoop_path).getLength()


def glob_relative_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to `directory`."""
    file_system, path = get_filesystem_and_path(
        spark.sparkContext, f"{escape_glob(directory)}/{pattern}"
    )
    statuses = file_system.globStatus(path) or []
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(status.getPath().toString().split("/")[-depth:]) for status in statuses
    )


def percent_decode(segment: Column) -> Column:
    """Decode a percent-encoded path segment, preserving literal plus signs."""
    return when(
        segment.contains("%"), url_decode(replace(segment, lit("+"), lit("%2B")))
    ).otherwise(segment)
