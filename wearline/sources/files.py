"""Manage small control files on Hadoop-compatible storage: local disk, HDFS or object stores."""

from __future__ import annotations

import json
import random
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class LockHeldError(RuntimeError):
    """Raised when another run holds the requested lock."""


class FileSystemClient:
    """A client for JSON files, directories and locks on the file system containing `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, for use outside Hadoop."""
        return self._fs.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a unique subdirectory of `parent` and delete only that subdirectory on exit."""
        temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._fs.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(path)
        )

    def read_json(self, path: str):
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, value) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()

    def publish_json(self, path: str, value) -> None:
        """Atomically create a JSON file by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_json(temp_path, value)
        if not self._fs.rename(self._path(temp_path), self._path(path)):
            raise OSError(f"Could not publish {path}")

    @contextmanager
    def claim(
        self, lock_dir: str, expiry_seconds: float = 24 * 3600, wait_seconds: float = 0
    ) -> Iterator[None]:
        """Acquire an exclusive lock for the block, or raise `LockHeldError` after `wait_seconds`.

        Each run writes its own lock file in `lock_dir` and backs off if it finds another.
        A crashed run's lock remains in effect until it expires or is removed manually.
        """
        lock_path = f"{lock_dir}/{uuid.uuid4().hex}"
        deadline = time.monotonic() + wait_seconds
        while not self._announce_alone(lock_path, expiry_seconds):
            self._fs.delete(self._path(lock_path), False)
            if time.monotonic() >= deadline:
                raise LockHeldError(
                    f"Another run is active, or crashed and left its file in {lock_dir}"
                )
            time.sleep(random.uniform(0.2, 2))
        try:
            yield
        finally:
            self._fs.delete(self._path(lock_path), False)

    def _announce_alone(self, lock_path: str, expiry_seconds: float) -> bool:
        self.write_json(lock_path, None)
        lock_files = self._fs.listStatus(self._path(lock_path).getParent())
        mtimes = [lock_file.getModificationTime() / 1000 for lock_file in lock_files]
        return sum(max(mtimes) - mtime < expiry_seconds for mtime in mtimes) == 1
