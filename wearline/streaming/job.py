"""Shared `foreachBatch` runner for the streaming jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wearline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], object]

# Use RocksDB to keep state on executor disks instead of the heap. Session settings take precedence.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_PROGRESS_INTERVAL_SECONDS = 10


@dataclass(frozen=True)
class StreamJob:
    """A streaming source, its micro-batch handler and a reader for the current result.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Handlers read their
    tables as of before that batch and write under its ID, so no rows are lost or duplicated.
    """

    name: str
    warehouse: Warehouse
    source: DataFrame
    handle: BatchHandler
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval`, or with `availableNow` if none is given."""
        conf = self.warehouse.spark.conf
        for key, value in _STATE_STORE_CONFIG.items():
            conf.set(key, conf.get(key, None) or value)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source.writeStream.foreachBatch(self.handle)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def drain(self, interval: str | None = None) -> DataFrame:
        """Process all available input and return the result. With `interval`, run until stopped."""
        query, finished = self.start(interval), False
        while not finished:
            finished = query.awaitTermination(_PROGRESS_INTERVAL_SECONDS)
            self._record_ignored_rows(query)
        return self.result()

    def ignored_rows(self) -> int:
        """Return the number of late rows dropped by the watermark so far."""
        files = self.warehouse.files
        return sum(
            files.read_json(f"{self._ignored}/{n}") for n in files.names(self._ignored)
        )

    def _record_ignored_rows(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            dropped_count = sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            )
            path = f"{self._ignored}/{progress.batchId:08d}.json"
            if dropped_count and not self.warehouse.files.exists(path):
                log.warning(
                    "%s ignored %d rows behind its watermark", self.name, dropped_count
                )
                self.warehouse.files.write_json(path, dropped_count)

    @property
    def _ignored(self) -> str:
        return self.warehouse.path(f"{self.name}_ignored_rows")

    @property
    def checkpoint(self) -> str:
        return self.warehouse.path(f"{self.name}_checkpoint")
