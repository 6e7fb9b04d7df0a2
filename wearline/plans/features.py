"""Queries for feature tables, the train/validation split and features of in-service engines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.config import FeatureSpec, TrainingSettings
from wearline.frames import project
from wearline.jobs import features as jobs
from wearline.operators import sequences
from wearline.operators.cleaning import READING_KEY, clean_series
from wearline.operators.features import (
    POSITION,
    feature_arrays,
    compute_sensor_features,
)
from wearline.sources.tables import read_table
from wearline.sources.warehouse import Warehouse

SPEC = FeatureSpec()


def _materialize_features(
    spark: SparkSession, data_dir: str, job: str
) -> tuple[DataFrame, Warehouse]:
    warehouse = Warehouse.for_run(spark, job)
    return (
        jobs.build_feature_table(read_table(spark, data_dir, "readings"), warehouse),
        warehouse,
    )


def _field_sensor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "field_readings")
    return compute_sensor_features(*clean_series(raw, SPEC.sensors))


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table (a label and 155 features per reading) and return it as arrays."""
    feature_table, _ = _materialize_features(spark, data_dir, "feature_table_build")
    return project(feature_table, *READING_KEY, "rul", "cycle_norm", **feature_arrays())


def engine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training and validation feature sets and return each engine's split assignment."""
    warehouse = Warehouse.for_run(spark, "engine_split")
    raw = read_table(spark, data_dir, "readings")
    jobs.build_feature_table(raw, warehouse, split_by=TrainingSettings())
    return warehouse.read("engine_split")


def feature_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored feature table against its schema and profile each feature."""
    _, warehouse = _materialize_features(spark, data_dir, "feature_table_audit")
    return jobs.audit_feature_table(warehouse)


def feature_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each key and label rule in the stored feature table."""
    _, warehouse = _materialize_features(spark, data_dir, "feature_schema_violations")
    return jobs.check_feature_table(warehouse)


def feature_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fleet features from the first 90% of the id range, then load the rest incrementally."""
    raw = read_table(spark, data_dir, "field_readings")
    min_id, max_id = raw.selectExpr("min(reading_id)", "max(reading_id)").first()
    cutoff_id = 0 if min_id is None else min_id + 9 * (max_id - min_id) // 10
    table = jobs.IncrementalFeatureTable(
        Warehouse.for_run(spark, "feature_table_refresh")
    )
    table.apply_load(raw.filter(f"reading_id <= {cutoff_id}"), load_no=1)
    table.apply_load(raw.filter(f"reading_id > {cutoff_id}"), load_no=2)
    return project(table.read(), *READING_KEY, "load_no", **feature_arrays())


def sensor_lags_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and delta features for the model sensors, from the first reading on."""
    arrays = feature_arrays()
    lags = {
        kind: f"if({POSITION} > {lag}, {arrays[kind]}, NULL)"
        for lag, kind in zip(SPEC.lags, SPEC.lag_kinds)
    }
    return project(
        _field_sensor_features(spark, data_dir),
        *READING_KEY,
        **lags,
        delta=arrays["delta"],
    )


def sensor_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model sensor's rolling mean and standard deviation, from the first reading on."""
    return _field_sensor_features(spark, data_dir).selectExpr(
        *READING_KEY, *SPEC.columns_of(*SPEC.rolling_kinds)
    )


def sensor_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model sensor's rolling linear trend, from the first reading on."""
    return _field_sensor_features(spark, data_dir).selectExpr(
        *READING_KEY, *SPEC.columns_of("trend")
    )


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each failed engine's history into sliding-window sequences with an RUL target."""
    raw = read_table(spark, data_dir, "readings")
    return sequences.sliding_sequences(*clean_series(raw, SPEC.sensors))
