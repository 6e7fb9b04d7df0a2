"""Parquet tables with idempotent batch writes, for exactly-once sinks."""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wearline.frames import extend, latest_per_key, literal_frame
from wearline.session import checkpointed
from wearline.sources.table_folders import BATCH, PARTITION_COLUMN, UPSERT
from wearline.sources.warehouse import Warehouse

# Partition expressions for keyed tables. Each produces a bounded number of partitions.
PARTITION_BY_ENGINE = "pmod(coalesce(engine_id, 0) div 256, 4096)"
PARTITION_BY_READING = "pmod(coalesce(reading_id, 0) div 1000000, 4096)"
PARTITION_BY_DAY = "pmod(coalesce(unix_seconds(window_start), 0) div 86400, 4096)"
UNPARTITIONED = "0"

_MOST_BROADCAST_KEYS = 1_000_000
_MOST_FILES_PER_PARTITION = 8


class _Table:
    def __init__(self, warehouse: Warehouse, name: str, schema: str) -> None:
        self.path = warehouse.path(name)
        self._warehouse = warehouse
        self._folders = warehouse.folders(name)
        self._schema = schema

    def create(self) -> None:
        """Create the table if it does not exist."""
        self._warehouse.files.make_folder(self.path)

    def last_batch(self, before: float = math.inf) -> int | None:
        latest = self._folders.latest(before)
        return latest.number if latest else None

    def _is_repeat(self, batch_id: int, rows: DataFrame) -> bool:
        """Return whether the batch is already committed. If so, evaluate and discard `rows`."""
        if self.last_batch(before=batch_id + 1) != batch_id:
            return False
        # Streaming state only advances when the batch is evaluated, so run a no-op write.
        rows.write.save(format="noop", mode="overwrite")
        return True

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        spark, paths = self._warehouse.spark, list(paths)
        if not paths:
            return literal_frame(spark, self._schema)
        return spark.read.schema(self._schema).parquet(*paths)


class BatchTable(_Table):
    """An append-only table with one directory per batch. Writes are idempotent per batch ID."""

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or its snapshot prior to batch `before`."""
        return self._scan(folder.path for folder in self._folders.committed(before))

    def newest(self, before: float = math.inf) -> DataFrame:
        """Read the latest committed batch prior to batch `before`."""
        latest = self._folders.latest(before)
        return self._scan([latest.path] if latest else [])

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write `rows` as batch `batch_id` and return the committed rows."""
        if not self._is_repeat(batch_id, rows):
            self._folders.write(rows, BATCH, batch_id)
        return self.newest(before=batch_id + 1)

    def append(self, rows: DataFrame) -> DataFrame:
        """Write `rows` as the next batch."""
        return self.write(self._folders.next_number(), rows)


class KeyedTable(_Table):
    """A partitioned table with one row per key. Upserts rewrite only the affected partitions.

    `partition` is a SQL expression over the key columns. Keys must be unique within a batch.
    The row with the highest `version` is retained for each key; the default is last-write-wins.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        key: Sequence[str],
        partition: str = PARTITION_BY_ENGINE,
        version: str | None = None,
    ) -> None:
        super().__init__(warehouse, name, schema)
        self._key = list(key)
        self._partition = partition
        self._version = version

    def read(
        self, before: float = math.inf, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its snapshot prior to batch `before`.

        If `near` is given, prune the scan to the partitions that its keys map to.
        """
        manifest = self._folders.partitions(before)
        if manifest and near is not None:
            partition_values = near.selectExpr(self._partition).distinct().collect()
            partition_names = {
                f"{PARTITION_COLUMN}={value}" for (value,) in partition_values
            }
            manifest = {
                name: manifest[name] for name in partition_names & manifest.keys()
            }
        return self._scan(
            f"{self.path}/{folder}/{name}" for name, folder in manifest.items()
        )

    def lookup(self, df: DataFrame, before: float = math.inf) -> DataFrame:
        """Return the rows whose keys appear in `df`."""
        keys_df = df.select(*self._key).distinct()
        return self.read(before, near=keys_df).join(keys_df, self._key, "left_semi")

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert `rows` as batch `batch_id`."""
        if self._is_repeat(batch_id, rows):
            return
        manifest = self._folders.partitions(before=batch_id)
        fs = self._warehouse.files
        if manifest:
            rows = checkpointed(rows)
            output_df = self._merged(rows, self.read(batch_id, near=rows))
        else:
            output_df = self._arranged(rows)
        folder = self._folders.write(output_df, UPSERT, batch_id)
        written_partitions = [
            name for name in fs.names(folder.path) if name.startswith(PARTITION_COLUMN)
        ]
        manifest |= dict.fromkeys(written_partitions, posixpath.basename(folder.path))
        fs.publish_json(folder.marker, manifest)

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add `PARTITION_COLUMN` to `rows` if it is missing."""
        return (
            rows
            if PARTITION_COLUMN in rows.columns
            else extend(rows, **{PARTITION_COLUMN: self._partition})
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return self.placed(rows).hint("rebalance", PARTITION_COLUMN)

    def _merged(self, rows: DataFrame, stored: DataFrame) -> DataFrame:
        combined_df = extend(self.placed(rows), _is_new="true").unionByName(
            extend(self.placed(stored), _is_new="false")
        )
        latest_df = latest_per_key(
            combined_df, [PARTITION_COLUMN, *self._key], self._version or "_is_new"
        )
        return latest_df.drop("_is_new").hint("rebalance", PARTITION_COLUMN)


class WideTable(KeyedTable):
    """A last-write-wins keyed table for rows that are too wide to shuffle efficiently.

    Batches are written with their existing partitioning, so repartition by `PARTITION_COLUMN`
    while the rows are still narrow. Unchanged rows are copied to the new files without a shuffle.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: str, key: Sequence[str]
    ) -> None:
        super().__init__(warehouse, name, schema, key)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return self.placed(rows)

    def _merged(self, rows: DataFrame, stored: DataFrame) -> DataFrame:
        """Merge `rows` into `stored` using a broadcast anti join.

        Fall back to a shuffle if there are too many keys to broadcast or the files need compaction.
        """
        matched_keys = checkpointed(
            rows.select(*self._key).intersect(stored.select(*self._key))
        )
        files = stored.inputFiles()
        needs_compaction = len(files) > _MOST_FILES_PER_PARTITION * len(
            set(map(posixpath.dirname, files))
        )
        if needs_compaction or matched_keys.count() > _MOST_BROADCAST_KEYS:
            return super()._merged(rows, stored)
        join_condition = [
            stored[name].eqNullSafe(matched_keys[name]) for name in self._key
        ]
        unchanged_df = stored.join(broadcast(matched_keys), join_condition, "left_anti")
        return self.placed(rows).unionByName(self.placed(unchanged_df))
