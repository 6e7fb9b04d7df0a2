"""Ingest, validate, label and profile raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.config import MODEL_SENSORS, SENSORS
from wearline.jobs import ingest
from wearline.operators import cleaning, profiles
from wearline.operators.cleaning import clean_readings, clean_series
from wearline.operators.labels import label_failed_engines
from wearline.operators.lines import parse_lines
from wearline.operators.validation import raw_violations
from wearline.sources.tables import read_table, table_path
from wearline.sources.warehouse import Warehouse


def _read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, name)
        for name in ("readings", "field_readings")
    }


def ingest_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the test set and return the true remaining useful life (RUL) per engine and cycle."""
    labelled_df = ingest.load_test_set(
        read_table(spark, data_dir, "field_readings"),
        read_table(spark, data_dir, "final_rul"),
        Warehouse.for_run(spark, "ingest_test_set"),
    )
    return labelled_df.select(
        "engine_id", "cycle", "cycles_left_at_end", "rul", "failure"
    )


def raw_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid training lines and return the rejection reason for each."""
    parsed_df = parse_lines(read_table(spark, data_dir, "train_lines"))
    warehouse = Warehouse.for_run(spark, "raw_line_rejects")
    return ingest.quarantine_lines(parsed_df, warehouse).drop("line")


def raw_schema_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count raw readings violating each schema rule. If `strict`, any violation fails the run."""
    # Read with the file's own schema: the declared one would fill a missing column with nulls.
    return raw_violations(spark.read.parquet(table_path(data_dir, "readings")), strict)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, invalid, superseded and clean readings per source."""
    return cleaning.load_summary(_read_sources(spark, data_dir))


def ingest_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of engines and readings per source."""
    return cleaning.estimate_load_summary(_read_sources(spark, data_dir))


def engine_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime and data completeness of each failed engine."""
    return cleaning.engine_lifetimes(
        clean_readings(read_table(spark, data_dir, "readings"), [])
    )


def rul_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading of a failed engine with its RUL, failure flag and normalised cycle."""
    raw_df = read_table(spark, data_dir, "readings")
    labelled_df = label_failed_engines(*clean_series(raw_df, []))
    return labelled_df.select("engine_id", "cycle", "rul", "failure", "cycle_norm")


def sensor_stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model sensor's mean, standard deviation and drift per degradation stage."""
    raw_df = read_table(spark, data_dir, "readings")
    labelled_df = label_failed_engines(*clean_series(raw_df, MODEL_SENSORS))
    return profiles.stage_profile(labelled_df)


def near_constant_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variability statistics per sensor and flag near-constant sensors."""
    raw_df = read_table(spark, data_dir, "readings")
    return profiles.sensor_variation(clean_readings(raw_df, SENSORS))
