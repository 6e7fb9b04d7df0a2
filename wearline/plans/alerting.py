"""Queries for alert decisions, the alert log and alert rule analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.numbers import finite
from wearline.operators import alerts, anomaly
from wearline.sources.alert_log import AlertLog
from wearline.sources.tables import read_table
from wearline.sources.warehouse import Warehouse


def _load_classified_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    score_log, registry = (
        read_table(spark, data_dir, t) for t in ("score_log", "model_registry")
    )
    return alerts.classify_score_log(score_log, registry, *columns)


def alert_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score's anomaly level, alert level and action, using its model's thresholds."""
    return _load_classified_scores(spark, data_dir, "engine_id").select(
        "score_id",
        "engine_id",
        "anomaly_level",
        "alert_level",
        "recommended_action",
        "is_anomaly",
        "is_failure",
    )


def alert_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the alerts triggered by the scores to the existing log and return the updated log."""
    log = AlertLog(Warehouse.for_run(spark, "alert_log_append"))
    log.adopt(read_table(spark, data_dir, "alerts"))
    classified_scores = _load_classified_scores(
        spark, data_dir, "engine_id", "scored_at"
    )
    log.append(classified_scores, "score", source_id="score_id", time="scored_at")
    return log.read()


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent alerts, newest first."""
    return alerts.get_latest_alerts(read_table(spark, data_dir, "alerts"))


def score_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scores and levels by degradation stage, to help tune the alert rules."""
    return alerts.distribution_by_stage(
        _load_classified_scores(spark, data_dir, "degradation")
    )


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alert levels per degradation stage for a range of candidate anomaly thresholds."""
    score_log = read_table(spark, data_dir, "score_log")
    return alerts.threshold_sweep(alerts.deduplicate_scores(score_log, "degradation"))


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the alert rules, returning alert counts and lead time per model and holdout engine."""
    predictions = read_table(spark, data_dir, "holdout_predictions")
    valid_predictions = predictions.filter(finite("failure_probability"))
    layout = anomaly.per_engine_layout(predictions)
    forecasts = anomaly.clean_forecasts(
        valid_predictions, layout, also=["failure_probability"]
    )
    return alerts.backtest(
        forecasts, read_table(spark, data_dir, "model_registry"), layout
    )
