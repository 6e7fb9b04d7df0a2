"""Streaming ingestion jobs for text lines and live readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wearline.config import FeatureSpec
from wearline.frames import aggregate, latest_per_key, schema_ddl, build_range_predicate
from wearline.operators import lines
from wearline.operators.arrivals import LATE_SCHEMA, highest_cycles, late_readings
from wearline.operators.cleaning import (
    READING_KEY,
    filter_invalid_readings,
    filter_valid_readings,
)
from wearline.operators.series import SeriesLayout
from wearline.session import cached, run_concurrently
from wearline.sources.batch_tables import PARTITION_BY_READING, BatchTable, KeyedTable
from wearline.sources.tables import reading_schema
from wearline.sources.text import LINE_POSITION_TYPE, with_line_ids
from wearline.sources.warehouse import Warehouse
from wearline.streaming.job import StreamJob


def line_tables(
    warehouse: Warehouse,
    id_type: str = LINE_POSITION_TYPE,
    spec: FeatureSpec = FeatureSpec(),
) -> tuple[BatchTable, BatchTable]:
    """Return the tables of valid and rejected lines that `ingest_lines` appends to."""
    source_ddl = f"line_id {id_type}, file_name string"
    reading_ddl = reading_schema(spec.measurements)
    rejection_ddl = "field_count bigint, reason string, line string"
    return (
        BatchTable(
            warehouse,
            "streamed_lines",
            f"{source_ddl}, engine_id bigint, {reading_ddl}",
        ),
        BatchTable(
            warehouse, "rejected_streamed_lines", f"{source_ddl}, {rejection_ddl}"
        ),
    )


def ingest_lines(
    raw_lines: DataFrame, warehouse: Warehouse, spec: FeatureSpec = FeatureSpec()
) -> StreamJob:
    """Append valid lines to a typed table and invalid lines to a quarantine table.

    `raw_lines` must come from `stream_lines` or already have `line_id` and `file_name` columns.
    """
    line_id_type = dict(raw_lines.dtypes).get("line_id")
    table, quarantine = line_tables(warehouse, line_id_type or LINE_POSITION_TYPE, spec)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = batch_df if line_id_type else with_line_ids(batch_df)
        with cached(lines.parse_lines(lines_df, spec.measurements)) as parsed_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: table.write(
                    batch_id, lines.select_valid_lines(parsed_df, spec.measurements)
                ),
                lambda: quarantine.write(batch_id, lines.rejected_lines(parsed_df)),
            )

    return StreamJob("streamed_lines", warehouse, raw_lines, process_batch, table.read)


def rejected_readings_table(warehouse: Warehouse, schema: str) -> KeyedTable:
    """Return the quarantine table `deduplicate_readings` uses for readings with this schema."""
    return KeyedTable(
        warehouse,
        "rejected_live_readings",
        f"{schema}, reason string",
        ["reading_id"],
        PARTITION_BY_READING,
    )


def deduplicate_readings(
    raw: DataFrame, warehouse: Warehouse, spec: FeatureSpec = FeatureSpec()
) -> StreamJob:
    """Upsert the valid reading with the highest ID per engine and cycle into `live_readings`."""
    schema = schema_ddl(raw)
    table = KeyedTable(
        warehouse, "live_readings", schema, READING_KEY, version="reading_id"
    )
    quarantine = rejected_readings_table(warehouse, schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = latest_per_key(
            filter_valid_readings(batch_df, spec.measurements),
            READING_KEY,
            "reading_id",
        )
        invalid_df = filter_invalid_readings(
            batch_df, spec.measurements
        ).dropDuplicates(["reading_id"])
        run_concurrently(
            batch_df.sparkSession,
            lambda: table.write(batch_id, latest_df),
            lambda: quarantine.write(batch_id, invalid_df),
        )

    def read_result() -> DataFrame:
        return table.read().select(
            *READING_KEY, *(c for c in raw.columns if c not in READING_KEY)
        )

    return StreamJob("live_readings", warehouse, raw, process_batch, read_result)


class _LateReadingDetector:
    """Detect late readings using per-engine state (the frontier): highest cycles and last ID.

    A reading that arrives after one with a higher ID may change earlier results. Only in that
    case are the engine's previous readings reprocessed.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        arrival_schema = "reading_id bigint, engine_id bigint, cycle bigint"
        state_schema = "engine_id bigint, cycles array<bigint>, last_id bigint"
        self.late = KeyedTable(
            warehouse,
            "late_readings",
            LATE_SCHEMA,
            ["reading_id"],
            PARTITION_BY_READING,
        )
        self._arrivals = BatchTable(warehouse, "reading_arrivals", arrival_schema)
        self._frontiers = KeyedTable(
            warehouse, "engine_frontiers", state_schema, ["engine_id"]
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        has_history = self._arrivals.last_batch(before=batch_id) is not None
        deduplicated_df = (
            self._unseen(batch_df, batch_id) if has_history else batch_df.distinct()
        )
        new_df = self._arrivals.write(batch_id, deduplicated_df)
        candidates_df, prior_cycles_df, combined_df = new_df, None, new_df
        if has_history:
            first_ids_df = aggregate(new_df, ["engine_id"], first_id="min(reading_id)")
            state_df = self._frontiers.lookup(first_ids_df, before=batch_id).join(
                first_ids_df, "engine_id"
            )
            cycles_df = state_df.selectExpr(
                "*", "explode(cycles) AS cycle", "last_id AS reading_id"
            )
            combined_df = new_df.unionByName(cycles_df.select(*new_df.columns))
            prior_cycles_df = cycles_df.filter("first_id > last_id")
            out_of_order_df = state_df.filter("first_id < last_id")
            if not out_of_order_df.isEmpty():
                history_df = self._arrivals.read(before=batch_id)
                layout = SeriesLayout.fit(history_df, ["engine_id"], ["reading_id"])
                candidates_df = new_df.unionByName(
                    layout.attach(history_df, out_of_order_df, "left_semi")
                )

        last_ids_df = aggregate(combined_df, ["engine_id"], last_id="max(reading_id)")
        new_state_df = highest_cycles(combined_df, ["engine_id"]).join(
            last_ids_df, "engine_id"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.late.write(
                batch_id, late_readings(candidates_df, prior_cycles_df)
            ),
            lambda: self._frontiers.write(batch_id, new_state_df),
        )

    def _unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        existing_df = self._arrivals.read(before=batch_id).filter(
            build_range_predicate(batch_df, "reading_id")
        )
        return batch_df.distinct().join(existing_df, "reading_id", "left_anti")


def record_late_readings(
    raw: DataFrame, warehouse: Warehouse, spec: FeatureSpec = FeatureSpec()
) -> StreamJob:
    """Write valid readings that arrived after a higher cycle to `late_readings`."""
    detector = _LateReadingDetector(warehouse)
    arrivals_df = filter_valid_readings(raw, spec.measurements).select(
        "reading_id", *READING_KEY
    )
    return StreamJob(
        "late_readings", warehouse, arrivals_df, detector.handle, detector.late.read
    )
