"""Streaming results match the batch result regardless of micro-batch boundaries or restarts."""

import shutil
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    append_parquet_file,
    make_fleet_readings,
    collect_sorted_rows,
    text_line,
)
from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.odd_tables import START
from wearline.frames import schema_ddl
from wearline.operators.alerts import classify_score_log
from wearline.operators.cleaning import filter_invalid_readings
from wearline.operators.monitoring import running_rates
from wearline.plans import streams_sql
from wearline.sources.tables import read_table, stream_table, table_path
from wearline.sources.text import stream_lines
from wearline.streaming import ingest, monitoring


def crash_before_commit(job):
    """Fail the next micro-batch after it writes its output but before Spark commits it."""

    def handle_then_fail(batch_df, batch_id):
        job.handle(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replace(job, handle=handle_then_fail).drain()


def run_with_crash_and_restart(spark, data_dir, table, batches, make_job):
    """Process the first batch normally, then the rest in a run that crashes and restarts."""

    def build_job():
        return make_job(stream_table(spark, str(data_dir), table, files_per_batch=1))

    append_parquet_file(data_dir, table, batches[0])
    build_job().drain()
    for batch in batches[1:]:
        append_parquet_file(data_dir, table, batch)
    crash_before_commit(build_job())
    return build_job().drain()


def read_table_files(data_dir, table):
    return [
        pq.read_table(file)
        for file in sorted(Path(table_path(data_dir, table)).iterdir())
    ]


@pytest.mark.parametrize(
    ("make_job", "table", "statement"),
    [
        (ingest.deduplicate_readings, "field_readings", streams_sql.LIVE_READINGS),
        (ingest.record_late_readings, "field_readings", streams_sql.LATE_READINGS),
        (monitoring.request_rates, "request_log", streams_sql.REQUEST_RATES),
        (
            monitoring.sliding_latency_p95,
            "request_log",
            streams_sql.SLIDING_LATENCY_P95,
        ),
        (monitoring.score_alerts, "score_log", streams_sql.SCORE_ALERTS),
        (monitoring.engine_status, "score_log", streams_sql.ENGINE_STATUS),
        (monitoring.alert_counts, "score_log", streams_sql.ALERT_COUNTS),
        (monitoring.running_totals, "score_log", streams_sql.RUNNING_TOTALS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_batch_with_out_of_order_and_duplicate_rows_after_crash(
    spark, odd_data, tmp_path, warehouse, make_job, table, statement
):
    registry = (
        [read_table(spark, odd_data, "model_registry")] if table == "score_log" else []
    )
    result = run_with_crash_and_restart(
        spark,
        tmp_path,
        table,
        read_table_files(odd_data, table),
        lambda df: make_job(df, *registry, warehouse),
    )
    assert_same_rows(result, run_duckdb_sql(statement, odd_data))


def test_late_readings_in_arrival_order(
    spark, odd_data, tmp_path, warehouse, short_segments
):
    ordered = pq.read_table(table_path(odd_data, "field_readings")).sort_by(
        "reading_id"
    )
    batches = [ordered[:100], ordered[90:-40], ordered[-40:]]
    result = run_with_crash_and_restart(
        spark,
        tmp_path,
        "field_readings",
        batches,
        lambda df: ingest.record_late_readings(df, warehouse),
    )
    assert_same_rows(result, run_duckdb_sql(streams_sql.LATE_READINGS, odd_data))


def test_invalid_readings_are_quarantined_once(spark, odd_data, warehouse):
    stream_df = stream_table(spark, odd_data, "field_readings", files_per_batch=2)
    ingest.deduplicate_readings(stream_df, warehouse).drain()
    raw_df = read_table(spark, odd_data, "field_readings")
    assert_same_rows(
        ingest.rejected_readings_table(warehouse, schema_ddl(raw_df)).read(),
        filter_invalid_readings(raw_df).distinct(),
    )


def test_every_incoming_text_line_is_loaded_or_quarantined(spark, tmp_path, warehouse):
    lines = [text_line(row) for row in make_fleet_readings({1: 6})]
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()

    def build_job():
        return ingest.ingest_lines(
            stream_lines(spark, str(input_dir), files_per_batch=1), warehouse
        )

    (input_dir / "a.txt").write_text("\n".join(["header", *lines[:4]]))
    build_job().drain()
    (input_dir / "b.txt").write_text("\r\n".join([*lines[3:], "", "1 2"]))
    shutil.copy(input_dir / "a.txt", input_dir / "c.txt")
    crash_before_commit(build_job())
    loaded_df = build_job().drain().orderBy("line_id")
    assert [row.cycle for row in loaded_df.collect()] == [
        1,
        2,
        3,
        4,
        4,
        5,
        6,
        1,
        2,
        3,
        4,
    ]
    reasons = Counter(
        row["reason"]
        for row in collect_sorted_rows(ingest.line_tables(warehouse)[1].read())
    )
    assert reasons == {"field_count": 3, "blank": 1}


@pytest.mark.parametrize(
    ("make_job", "column", "minutes_covered"),
    [
        (monitoring.request_rates, "requests", 1),
        (monitoring.sliding_latency_p95, "timed_requests", 5),
    ],
)
def test_watermark_deduplicates_and_reports_dropped_late_rows(
    spark, tmp_path, warehouse, make_job, column, minutes_covered
):
    def make_request(log_id, minutes):
        fields = dict.fromkeys(["method", "endpoint", "status"], "x") | {
            "latency_seconds": 0.1
        }
        return fields | {
            "log_id": log_id,
            "requested_at": START + timedelta(minutes=minutes),
        }

    for batch in (
        [make_request(1, 0), make_request(2, 100)],
        [
            make_request(2, 100),
            make_request(3, 100),
            make_request(4, 95),
            make_request(5, 0),
        ],
    ):
        append_parquet_file(tmp_path, "request_log", batch)
        job = make_job(
            stream_table(spark, str(tmp_path), "request_log"), warehouse, "10 minutes"
        )
        result = job.drain()
    window_counts = [
        ((row["window_start"] - START).total_seconds() // 60, row[column])
        for row in collect_sorted_rows(result, "window_start")
    ]
    assert window_counts == sorted(
        (minute - offset, count)
        for minute, count in [(0, 1), (95, 1), (100, 2)]
        for offset in range(minutes_covered)
    )
    assert job.ignored_rows() == 1
