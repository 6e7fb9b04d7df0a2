"""Schemas and batch and streaming readers for the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wearline.config import MEASUREMENTS


def double_columns_ddl(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} double" for name in columns)


def reading_schema(measurements: Sequence[str]) -> str:
    return f"cycle bigint, {double_columns_ddl(measurements)}"


def fleet_schemas(measurements: Sequence[str]) -> dict[str, str]:
    """Return the schemas of the tables whose columns depend on the fleet's measurements."""
    reading_ddl = reading_schema(measurements)
    return {
        "readings": f"reading_id bigint, engine_id bigint, {reading_ddl}",
        "field_readings": f"reading_id bigint, recorded_at timestamp, engine_id bigint, {reading_ddl}",
        "score_requests": (
            "request_id bigint, received_at timestamp, engine_id bigint, degradation string, "
            f"posted array<struct<{reading_ddl}>>"
        ),
    }


SCHEMAS = {
    **fleet_schemas(MEASUREMENTS),
    "train_lines": "line_id bigint, file_name string, line string",
    "final_rul": "line_no bigint, line string",
    "request_bodies": "body_id bigint, received_at timestamp, body string",
    "holdout_predictions": (
        "model_id bigint, engine_id bigint, cycle bigint, actual_rul bigint, "
        "predicted_rul double, failure_probability double"
    ),
    "model_registry": (
        "model_id bigint, model_name string, model_role string, training_seconds double, "
        "thresholds struct<warning double, critical double, mean double, std double>"
    ),
    "score_log": (
        "score_id bigint, scored_at timestamp, engine_id bigint, model_id bigint, "
        "degradation string, forecast double, anomaly_score double, failure_probability double"
    ),
    "alerts": (
        "id bigint, engine_id bigint, created_at string, anomaly_score double, "
        "failure_probability double, alert_level string, recommended_action string"
    ),
    "request_log": (
        "log_id bigint, requested_at timestamp, method string, endpoint string, status string, "
        "latency_seconds double"
    ),
    "metric_samples": (
        "instance string, metric string, labels string, le double, scraped_at timestamp, "
        "sample_value double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def _schema(name: str, measurements: Sequence[str]) -> str:
    return fleet_schemas(measurements).get(name) or SCHEMAS[name]


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    measurements: Sequence[str] = MEASUREMENTS,
) -> DataFrame:
    return spark.read.schema(_schema(name, measurements)).parquet(
        table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    measurements: Sequence[str] = MEASUREMENTS,
) -> DataFrame:
    """Read the table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(_schema(name, measurements))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
