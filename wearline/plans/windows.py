"""Validate, parse, flatten and build scoring windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.config import MEASUREMENTS
from wearline.frames import project
from wearline.jobs import ingest
from wearline.operators import windows
from wearline.operators.features import feature_arrays
from wearline.operators.sequences import window_patches
from wearline.sources.tables import read_table
from wearline.sources.warehouse import Warehouse

_READING_KEY_COLUMNS = ("request_id", "reading_no", "engine_id", "cycle")


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.valid_requests(read_table(spark, data_dir, "score_requests"))


def window_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request window as rejected (with a reason), too short or ready to score."""
    requests_df = read_table(spark, data_dir, "score_requests")
    validated_df = ingest.ingest_requests(
        requests_df, Warehouse.for_run(spark, "window_validation")
    )
    return validated_df.select(
        "request_id", "engine_id", "reading_count", "status", "reason"
    )


def request_json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON requests into typed windows, flagging malformed or invalid ones."""
    bodies_df = read_table(spark, data_dir, "request_bodies")
    return project(
        ingest.ingest_request_bodies(
            bodies_df, Warehouse.for_run(spark, "request_json_parse")
        ),
        "body_id",
        status="if(reason IS NULL, 'valid', if(reason = 'malformed', reason, 'invalid'))",
        engine_id="engine_id",
        reading_count="bigint(array_size(posted))",
        **windows.WINDOW_ARRAYS,
    )


def window_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid request windows into one row per reading, numbered in submission order."""
    readings_df = windows.flatten_windows(_read_valid_requests(spark, data_dir))
    return readings_df.selectExpr(*_READING_KEY_COLUMNS, *MEASUREMENTS)


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scoring features using only the readings within each request window."""
    features_df = windows.window_features(
        _read_valid_requests(spark, data_dir), ["request_id"]
    )
    return project(features_df, *_READING_KEY_COLUMNS, "cycle_norm", **feature_arrays())


def latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scoring window from the latest readings of each in-service engine."""
    raw_df = read_table(spark, data_dir, "field_readings")
    latest_df = windows.latest_clean_windows(raw_df, MEASUREMENTS)
    return project(
        latest_df,
        "engine_id",
        "window_size",
        "first_cycle",
        "last_cycle",
        **windows.WINDOW_ARRAYS,
    )


def sequence_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each valid window into overlapping, flattened patches for the sequence model."""
    return window_patches(_read_valid_requests(spark, data_dir), ["request_id"])
