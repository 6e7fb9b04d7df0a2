"""Streaming counts and sums over a log, grouped by time window and label."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.frames import aggregate, schema_ddl
from wearline.sources.batch_tables import PARTITION_BY_DAY, UNPARTITIONED, KeyedTable
from wearline.sources.warehouse import Warehouse
from wearline.streaming.job import StreamJob


@dataclass(frozen=True)
class IncrementalAggregation:
    """Additive aggregates (`sums`) grouped by `labels` and an optional time window.

    `seconds` is the window duration (None aggregates over all time), and `slide_seconds` is the
    optional slide interval. Rows are deduplicated on `id_column`, and `present` transforms the
    aggregates into the final result.
    """

    name: str
    id_column: str
    time_column: str
    sums: Mapping[str, str]
    labels: tuple[str, ...] = ()
    seconds: int | None = None
    slide_seconds: int | None = None
    present: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def key(self) -> list[str]:
        return [*(["window_start"] if self.seconds else []), *self.labels]

    def count(self, df: DataFrame) -> DataFrame:
        if not self.seconds:
            return aggregate(df, self.labels, **self.sums)
        slide = self.slide_seconds or self.seconds
        window = F.window(
            self.time_column, f"{self.seconds} seconds", f"{slide} seconds"
        )
        agg_df = aggregate(df, [window, *self.labels], **self.sums)
        return agg_df.selectExpr(
            "window.start AS window_start", *self.labels, *self.sums
        )

    def job(
        self, log_df: DataFrame, warehouse: Warehouse, horizon: str | None = None
    ) -> StreamJob:
        """Build a streaming job that upserts the aggregates into their table.

        Spark's state store holds the seen IDs and the aggregates. Without `horizon`, rows count no
        matter how late they arrive, so every ID is retained. With it, such as `"2 hours"`, state is
        bounded by that watermark; older rows are dropped and counted by `StreamJob.ignored_rows`.
        """
        if horizon:
            watermarked_df = log_df.withWatermark(self.time_column, horizon)
            agg_df = self.count(
                watermarked_df.dropDuplicatesWithinWatermark([self.id_column])
            )
        else:
            agg_df = self.count(log_df.dropDuplicates([self.id_column]))
        partitioning = PARTITION_BY_DAY if self.seconds else UNPARTITIONED
        table = KeyedTable(
            warehouse, self.name, schema_ddl(agg_df), self.key, partitioning
        )

        def upsert(batch_df: DataFrame, batch_id: int) -> None:
            table.write(batch_id, batch_df)

        def read_result() -> DataFrame:
            return self.present(table.read())

        return StreamJob(
            self.name, warehouse, agg_df, upsert, read_result, output_mode="update"
        )
