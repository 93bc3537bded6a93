"""Read and write binary files directly from tasks, on any file system that Arrow supports.

Each set of files has a Parquet manifest committed by Spark. Readers only open files listed in the manifest,
so orphaned files from failed or retried tasks are never read.
"""

from __future__ import annotations

from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from starwright.sources.folders import resolve_hadoop_path, list_visible_entries


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, so that tasks resolve the same location as Spark."""
    file_system, path = resolve_hadoop_path(spark, folder)
    uri = file_system.makeQualified(path).toUri()
    scheme = "s3" if uri.getScheme() == "s3a" else uri.getScheme()
    return f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    """Raise if the folder is not empty, because new files could overwrite those listed in a manifest."""
    if any(list_visible_entries(spark, folder)):
        raise FileExistsError(f"{folder} is not empty")


def write_file(uri: str, name: str, content: bytes) -> None:
    """Write a file to a temporary path in the folder, then rename it once the write is complete."""
    file_system, folder = FileSystem.from_uri(uri)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, f"{folder}/{name}")


def open_file(uri: str, name: str) -> pa.NativeFile:
    """Open a file in the folder for random access."""
    file_system, folder = FileSystem.from_uri(uri)
    return file_system.open_input_file(f"{folder}/{name}")
