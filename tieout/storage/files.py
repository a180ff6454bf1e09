"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tieout.functions.text import percent_decode


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, so it resolves identically in every process."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def strip_path_prefix(spark: SparkSession, prefix: str, file_path: Column) -> Column:
    """Return the decoded part of ``_metadata.file_path`` after ``prefix``, such as a directory ending in a slash."""
    # Append a placeholder character so that path normalization preserves the end of the prefix.
    file_system, hadoop_path = _get_fs_and_path(spark, f"{prefix}x")
    uri = file_system.makeQualified(hadoop_path).toUri()
    encoded_prefix = (
        "/" + f"{uri.getRawAuthority() or ''}{uri.getRawPath()}".lstrip("/")[:-1]
    )
    return percent_decode(
        F.substr(file_path, F.instr(file_path, encoded_prefix) + len(encoded_prefix))
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, in lexicographic order."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    if not (statuses := file_system.globStatus(hadoop_path)):
        return []
    # Join the paths in the JVM so fetching them takes one Py4J call instead of three per path.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    path_seq = _get_java_class(spark, "scala.runtime.ScalaRunTime").genericWrapArray(
        paths
    )
    return sorted(path_seq.mkString("\0").split("\0"))


def literal(path: str) -> str:
    """Escape glob metacharacters so the path matches only itself."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def commit_folder(spark: SparkSession, written: str, path: str) -> None:
    """Rename the staging directory ``written`` to its final ``path``. Fail if the target already exists."""
    file_system, target = _get_fs_and_path(spark, path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        _get_fs_and_path(spark, written)[1], target
    ):
        raise FileExistsError(path)


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file. Fail if it already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. Fail if it already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())
