"""Path helpers built on the Hadoop FileSystem API, so they work with any URI Spark can read."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path or URI."""
    jvm_path = _hadoop_class(spark, "fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark readers treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def parquet_relation(path: str) -> str:
    """Return a SQL table reference for querying the Parquet files at `path` directly."""
    return f"parquet.`{escape_glob(path).replace('`', '``')}`"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for `path`, so it resolves the same way on every node."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`, without glob expansion."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return a sorted list of the existing paths that match a glob pattern."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(jvm_path) or ()
    )
