"""File utilities for any Hadoop-compatible file system that Spark can read."""

import os
import posixpath
from collections.abc import Iterator
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's entries."""
    fs, hadoop_path = resolve(spark, folder)
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files under a folder, recursively."""
    fs, hadoop_path = resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under a folder."""
    fs, hadoop_path = resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def walk(
    spark: SparkSession, folder: str, prefix: str = ""
) -> Iterator[tuple[str, int, int]]:
    """Yield the relative path, size and modification time of each file under a folder."""
    fs, hadoop_path = resolve(spark, f"{folder}/{prefix}")
    for entry in fs.listStatus(hadoop_path):
        relative_path = prefix + entry.getPath().getName()
        if entry.isDirectory():
            yield from walk(spark, folder, f"{relative_path}/")
        else:
            yield relative_path, entry.getLen(), entry.getModificationTime()


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None."""
    fs, hadoop_path = resolve(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file, failing if it already exists."""
    fs, hadoop_path = resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def update_pointer(spark: SparkSession, path: str, target: str) -> None:
    """Point ``path`` at the ``target`` folder, relative to the pointer's parent, in one step.

    On the local file system the pointer is a symlink. Elsewhere it is a small ``.txt`` file
    containing the folder's full path. Only the pointer changes; no data is deleted.
    """
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.getUri().getScheme() == "file":
        link = hadoop_path.toUri().getPath()
        if os.path.exists(link) and not os.path.islink(link):
            raise FileExistsError(path)
        temp_link = os.path.join(os.path.dirname(link), f".{uuid4().hex}.pending")
        os.symlink(target, temp_link)
        os.replace(temp_link, link)
        return
    target_path = resolve(spark, posixpath.join(posixpath.dirname(path), target))[1]
    stream = fs.create(hadoop_path.suffix(".txt"), True)
    try:
        stream.write(target_path.toString().encode())
    finally:
        stream.close()


def resolve_pointer(spark: SparkSession, path: str) -> str:
    """Return a readable path to the target of a pointer written by ``update_pointer``."""
    return read_text(spark, f"{path}.txt") if exists(spark, f"{path}.txt") else path
