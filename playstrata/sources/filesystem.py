"""Helpers for small metadata files, using the Hadoop FileSystem API to support any storage Spark can read."""

import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = resolve_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def list_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the file names matching a glob pattern, in descending order."""
    file_system, path = resolve_path(spark, pattern)
    matches = file_system.globStatus(path) or []
    return (
        matches[index].getPath().getName() for index in reversed(range(len(matches)))
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. The target path must not already exist."""
    file_system, path = resolve_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        path, resolve_path(spark, target)[1]
    ):
        raise OSError(f"{source} could not be renamed to {target}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, path = resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> bool:
    """Create a text file atomically. Return False if it already exists."""
    file_system, temp_path = resolve_path(spark, f"{folder}/.draft-{uuid.uuid4().hex}")
    _, target = resolve_path(spark, f"{folder}/{name}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.exists(target) and file_system.rename(temp_path, target):
        return True
    file_system.delete(temp_path, False)
    return False
