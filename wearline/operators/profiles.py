"""Sensor profiling: mean, noise and drift per life stage, and near-constant sensor detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wearline.config import MODEL_SENSORS, SENSORS
from wearline.frames import aggregate, extend, project

_STAGE = """CASE WHEN rul > 100 THEN 'healthy' WHEN rul BETWEEN 30 AND 60 THEN 'mid'
    WHEN rul < 15 THEN 'critical' END"""


def _unpivot_sensors(
    df: DataFrame, id_cols: Sequence[str], sensors: Sequence[str]
) -> DataFrame:
    return df.selectExpr(
        *id_cols, f"posexplode(array({', '.join(sensors)})) AS (sensor_no, value)"
    )


def _sensor_name(sensors: Sequence[str]) -> str:
    return f"array({', '.join(map(repr, sensors))})[sensor_no]"


def stage_profile(
    labelled_df: DataFrame, sensors: Sequence[str] = MODEL_SENSORS
) -> DataFrame:
    """Compute the count, mean, standard deviation and drift per cycle for each stage and sensor.

    Drift is a pooled regression slope with a separate intercept per engine, so that differences
    between engines are not mistaken for wear.
    """
    stages_df = extend(labelled_df, stage=_STAGE).filter("stage IS NOT NULL")
    long_df = _unpivot_sensors(stages_df, ["stage", "engine_id", "cycle"], sensors)
    group_keys = ["stage", "sensor_no"]
    engine_keys = ["stage", "sensor_no", "engine_id"]
    moments = long_df.groupingSets([group_keys, engine_keys], *engine_keys).agg(
        expr("count(*) AS n"),
        expr("avg(value) AS mean"),
        expr("stddev_samp(value) AS std"),
        expr("covar_pop(value, cycle) * count(*) AS covariation"),
        expr("var_pop(cycle) * count(*) AS cycle_spread"),
    )
    overall = "FILTER (WHERE engine_id IS NULL)"
    per_engine = "FILTER (WHERE engine_id IS NOT NULL)"
    return aggregate(
        moments,
        group_keys,
        sensor=_sensor_name(sensors),
        reading_count=f"max(n) {overall}",
        mean=f"max(mean) {overall}",
        std=f"max(std) {overall}",
        drift_per_cycle=f"try_divide(sum(covariation) {per_engine}, sum(cycle_spread) {per_engine})",
    ).drop("sensor_no")


def sensor_variation(
    clean_df: DataFrame, sensors: Sequence[str] = SENSORS, std_threshold: float = 0.01
) -> DataFrame:
    """Compute summary statistics per sensor and flag sensors that vary too little to model."""
    stats_df = aggregate(
        _unpivot_sensors(clean_df, [], sensors),
        ["sensor_no"],
        # Floating-point summation error must not make a constant sensor appear to vary.
        mean="if(min(value) = max(value), min(value), avg(value))",
        std="if(min(value) = max(value), 0D, stddev_pop(value))",
        min_value="min(value)",
        max_value="max(value)",
    )
    return project(
        stats_df,
        f"{_sensor_name(sensors)} AS sensor",
        "mean",
        "std",
        "try_divide(std, abs(mean)) AS relative_std",
        "min_value",
        "max_value",
        near_constant=f"std < {std_threshold}D",
    )
