"""Path utilities for any Hadoop-compatible file system the cluster is configured to use."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def find_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the files under ``folder`` that match the glob ``pattern``, or an empty list if the folder is missing."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    glob_path = spark._jvm.org.apache.hadoop.fs.Path(f"{escaped_folder}/{pattern}")
    statuses = (
        glob_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob_path)
        or []
    )
    return [status.getPath().toString() for status in statuses if status.isFile()]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme, as Spark reports it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def change_extension(
    spark: SparkSession, folder: str, old_extension: str, new_extension: str
) -> None:
    """Rename the Spark part files in ``folder``, replacing ``old_extension`` with ``new_extension``."""
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    file_system = path_class(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for file in find_files(spark, folder, f"part-*{old_extension}"):
        if not file_system.rename(
            path_class(file),
            path_class(file.removesuffix(old_extension) + new_extension),
        ):
            raise OSError(f"Could not give {file} the extension {new_extension}")


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to ``path`` has completed, based on its ``_SUCCESS`` marker."""
    return bool(find_files(spark, path, "_SUCCESS"))
