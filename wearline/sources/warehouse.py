"""File-based storage for job outputs: named tables and JSON documents."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wearline.session import get_checkpoint_dir
from wearline.sources.files import FileSystemClient
from wearline.sources.table_folders import VERSION, TableFolders

_PLAIN_IDENTIFIER = re.compile(r"[a-zA-Z_][a-zA-Z0-9_]*")


class MissingTableError(LookupError):
    """Raised when a table has no committed write."""


class Warehouse:
    """Tables and documents under `root`, which may be any path or URI that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystemClient(spark, self.root)

    @classmethod
    def for_run(cls, spark: SparkSession, job_name: str) -> Warehouse:
        """Create an empty warehouse under the cluster's shared checkpoint directory."""
        return cls(
            spark, f"{get_checkpoint_dir(spark)}/wearline/{job_name}-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Where `name` is kept. Only plain identifiers pass, so no name leads out of the root."""
        if not _PLAIN_IDENTIFIER.fullmatch(name):
            raise ValueError(f"Table names must be plain identifiers, not {name!r}")
        return f"{self.root}/{name}"

    def folders(self, name: str) -> TableFolders:
        return TableFolders(self.files, self.path(name))

    def exists(self, name: str) -> bool:
        return bool(self.folders(name).latest())

    def replace(self, name: str, rows: DataFrame, kind: str = "parquet") -> DataFrame:
        """Atomically replace the table's data and schema, and return the stored table.

        Readers see the old version until the new one commits, so failed writes do not affect them.
        """
        folders = self.folders(name)
        version = folders.write(rows, VERSION, folders.next_number(), kind)
        return self.spark.read.load(version.path, kind, rows.schema)

    def replace_with_parts(
        self,
        name: str,
        rows: DataFrame,
        partition_column: str,
        partition_tables: Mapping[str, str],
    ) -> list[DataFrame]:
        """Replace a partitioned table and the tables that link to its partitions.

        `partition_tables` maps values of `partition_column` to table names. Each table links to a
        partition folder, so the data is written only once. None of the tables includes
        `partition_column`, whose values must not need path escaping. Returns the linked tables.
        """
        folders, partition_dfs = self.folders(name), []
        version = folders.write(
            rows, VERSION, folders.next_number(), by=partition_column
        )
        empty_df = rows.drop(partition_column).limit(0)
        for value, table_name in partition_tables.items():
            path = f"{version.path}/{partition_column}={value}"
            if not self.files.exists(path):
                empty_df.write.parquet(path)
            self.folders(table_name).link(path.removeprefix(f"{self.root}/"))
            partition_dfs.append(self.spark.read.schema(empty_df.schema).parquet(path))
        return partition_dfs

    def location(self, name: str) -> str:
        """Return the data folder of the latest version, which external tools can read directly."""
        folders = self.folders(name)
        latest = folders.latest()
        if not latest:
            raise MissingTableError(f"There is no table {name} in {self.root}")
        if latest.holds != VERSION:
            raise ValueError(f"{name} grows by batches; read it through its BatchTable")
        target = folders.linked(latest)
        return f"{self.root}/{target}" if target else latest.path

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name), recursiveFileLookup=True)

    def expired_folders(self) -> list[str]:
        """List folders no table needs. Storage admins may delete them after a retention period."""
        table_names = filter(_PLAIN_IDENTIFIER.fullmatch, self.files.names(self.root))
        tables = [self.folders(name) for name in table_names]
        link_targets = filter(None, (table.linked(table.latest()) for table in tables))
        linked_paths = {
            f"{self.root}/{target.rpartition('/')[0]}" for target in link_targets
        }
        return [
            f.path
            for table in tables
            for f in table.expired()
            if f.path not in linked_paths
        ]

    def save_document(self, name: str, value) -> None:
        self.files.write_json(f"{self.path(name)}.json", value)

    def load_document(self, name: str):
        return self.files.read_json(f"{self.path(name)}.json")
