"""Streaming binary file I/O for tasks on shared storage (local, HDFS, S3, GCS or Azure)."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from wearline.sources.files import FileSystemClient

_BUFFER_BYTES = 1 << 20


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its URI scheme, so tasks resolve it to the same file system as Spark."""
    return FileSystemClient(spark, path).qualified(path)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its qualified path. Raise if it is not empty."""
    fs = FileSystemClient(spark, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty.")
    fs.make_folder(folder)
    return fs.qualified(folder)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a fully qualified path for random-access reads."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def publish_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `path` once the write completes.

    This ensures that failed, retried or speculative tasks never leave a partial file at `path`.
    """
    fs, fs_path = _resolve_filesystem(path)
    temp_path = posixpath.join(posixpath.dirname(fs_path), f".{uuid.uuid4().hex}.draft")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as sink:
        yield sink
    fs.move(temp_path, fs_path)
