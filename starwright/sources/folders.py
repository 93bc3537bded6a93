"""File and folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def list_visible_entries(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names in a folder, skipping those Spark treats as hidden. A missing folder yields nothing."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if file_system.exists(path):
        names = (entry.getPath().getName() for entry in file_system.listStatus(path))
        yield from (name for name in names if not name.startswith(("_", ".")))


def read_file(spark: SparkSession, location: str) -> bytes | None:
    """Read a small file. Return None if it is missing, or empty bytes if it fails checksum verification."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    try:
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() not in (
            "ChecksumException",
            "EOFException",
        ):
            raise
        return b""


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create or overwrite a small file with ``content``."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write(content)


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the Spark application exits."""
    folder = f"{parent.rstrip('/')}/starwright-{uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Like ``make_temp_folder``, but delete the folder as soon as the context exits."""
    folder = make_temp_folder(spark, parent)
    try:
        yield folder
    finally:
        file_system, path = resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
