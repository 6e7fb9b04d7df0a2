"""Versioned folder layout and commit protocol for stored tables.

Each write goes to a new, numbered folder of plain files and becomes visible once its commit
marker exists. Writes are therefore atomic, and existing data is never overwritten or deleted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wearline.config import HIGH_CARDINALITY_PATTERN
from wearline.sources.files import FileSystemClient

# Write types: a full table snapshot, appended rows, or replacements for some partitions.
VERSION = "version"
BATCH = "batch"
UPSERT = "upsert"
PARTITION_COLUMN = "partition_no"
COMMIT_MARKER = "_SUCCESS"
PARTITION_MANIFEST = "_partitions.json"

# Instead of data files, a version may contain a link to a partition of another table.
LINK_FILE = "_link.json"

_FOLDER_NAME_PATTERN = re.compile(rf"({VERSION}|{BATCH}|{UPSERT})-(\d+)-attempt\d+")

_MAX_NARROW_COLUMNS = 64


def _parquet_options(columns: Sequence[str]) -> dict[str, object]:
    """Return Parquet options to shrink wide tables, as features are far larger than their input."""
    if len(columns) <= _MAX_NARROW_COLUMNS:
        return {}
    high_cardinality_columns = filter(HIGH_CARDINALITY_PATTERN.fullmatch, columns)
    return {
        "compression": "zstd",
        # Pages are compressed independently, so larger pages compress better.
        "parquet.page.row.count.limit": 130_000,
        **{
            f"parquet.enable.dictionary#{name}": False
            for name in high_cardinality_columns
        },
    }


class Folder(NamedTuple):
    number: int
    holds: str
    path: str

    @property
    def marker(self) -> str:
        """Path of the commit marker. Upserts use their partition manifest as the marker."""
        return f"{self.path}/{PARTITION_MANIFEST if self.holds == UPSERT else COMMIT_MARKER}"


class TableFolders:
    def __init__(self, files: FileSystemClient, path: str) -> None:
        self._files = files
        self._path = path

    def committed(self, before: float = math.inf) -> Iterator[Folder]:
        """Iterate over committed folders numbered below `before`, newest first."""
        newest_first = sorted(self._all(), reverse=True)
        return (
            f
            for f in newest_first
            if f.number < before and self._files.exists(f.marker)
        )

    def latest(self, before: float = math.inf) -> Folder | None:
        return next(self.committed(before), None)

    def next_number(self) -> int:
        latest = self.latest()
        return latest.number + 1 if latest else 0

    def partitions(self, before: float = math.inf) -> dict[str, str]:
        """Map each partition of an upserted table to the name of the folder that last wrote it."""
        latest = self.latest(before)
        return self._files.read_json(latest.marker) if latest else {}

    def expired(self) -> list[Folder]:
        """Return the folders no longer needed to read the table or replay its last write."""
        latest = self.latest()
        if not latest:
            return []
        retained_paths = {
            f.path for f in (self.committed() if latest.holds == BATCH else [latest])
        }
        if latest.holds == UPSERT:
            folder_names = [
                *self.partitions().values(),
                *self.partitions(latest.number).values(),
            ]
            retained_paths.update(f"{self._path}/{name}" for name in folder_names)
            retained_paths.add((self.latest(latest.number) or latest).path)
        return [
            f
            for f in self._all()
            if f.number <= latest.number and f.path not in retained_paths
        ]

    def write(
        self,
        df: DataFrame,
        write_type: str,
        number: int,
        kind: str = "parquet",
        by: str | None = None,
    ) -> Folder:
        folder = self._new(write_type, number)
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
            **_parquet_options(df.columns),
        }
        partition_column = PARTITION_COLUMN if write_type == UPSERT else by
        df.write.save(folder.path, kind, partitionBy=partition_column, **options)
        return folder

    def link(self, target: str) -> None:
        """Commit a version that points to the data at `target`."""
        folder = self._new(VERSION, self.next_number())
        self._files.write_json(f"{folder.path}/{LINK_FILE}", target)
        self._files.write_json(folder.marker, None)

    def linked(self, folder: Folder | None) -> str | None:
        """Return the target of a version created by `link`, or None if it is not a link."""
        if folder and self._files.exists(path := f"{folder.path}/{LINK_FILE}"):
            return self._files.read_json(path)
        return None

    def _new(self, write_type: str, number: int) -> Folder:
        attempt = sum(folder.number == number for folder in self._all()) + 1
        return Folder(
            number,
            write_type,
            f"{self._path}/{write_type}-{number:08d}-attempt{attempt}",
        )

    def _all(self) -> list[Folder]:
        return [
            Folder(int(match[2]), match[1], f"{self._path}/{name}")
            for name in self._files.names(self._path)
            if (match := _FOLDER_NAME_PATTERN.fullmatch(name))
        ]
