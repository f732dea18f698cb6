"""Path and small-file helpers that use Spark's Hadoop file system and credentials. Nothing is overwritten."""

import re
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

_SEPARATOR = "\0"


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob. They are fetched as one string to avoid per-path JVM calls."""
    filesystem, hadoop_path = _resolve(spark, f"{literal_glob(folder)}/{pattern}")
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.globStatus(hadoop_path)
    )
    return (
        spark._jvm.scala.Predef.genericWrapArray(paths)
        .mkString(_SEPARATOR)
        .split(_SEPARATOR)
        if paths
        else []
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, which must not already exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    (filesystem, source), (_, target) = _resolve(spark, path), _resolve(spark, new_path)
    if filesystem.exists(target) or not filesystem.rename(source, target):
        raise OSError(f"Cannot rename {path} to {new_path}")
