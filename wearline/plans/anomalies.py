"""Anomaly scores and thresholds computed from previously trained models' holdout predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.frames import project
from wearline.operators import anomaly
from wearline.operators.alerts import with_model_thresholds
from wearline.operators.series import SeriesLayout
from wearline.sources.tables import read_table
from wearline.sources.thresholds import load_thresholds, save_thresholds
from wearline.sources.warehouse import Warehouse

_FORECAST_KEY = ("model_id", "engine_id", "cycle")


def _load_forecasts_per_engine(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SeriesLayout]:
    predictions = read_table(spark, data_dir, "holdout_predictions")
    layout = anomaly.per_engine_layout(predictions)
    return anomaly.clean_forecasts(predictions, layout), layout


def _load_forecasts_per_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SeriesLayout]:
    predictions = read_table(spark, data_dir, "holdout_predictions")
    layout = anomaly.per_model_layout(predictions, ["model_id"])
    return anomaly.clean_forecasts(predictions, layout), layout


def _sequence_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SeriesLayout]:
    forecasts, layout = _load_forecasts_per_model(spark, data_dir)
    return anomaly.sequence_scores(forecasts, layout), layout


def residual_scores_per_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each residual against the rolling standard deviation of the same engine's residuals."""
    scores = anomaly.add_residual_scores(*_load_forecasts_per_engine(spark, data_dir))
    return scores.select(*_FORECAST_KEY, "residual", "score")


def residual_scores_across_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residual scores over one sequence per model, as used to fit the thresholds."""
    forecasts, layout = _load_forecasts_per_model(spark, data_dir)
    numbered = layout.with_running_sums(forecasts, row_no="1").drop("row_no_total")
    scores = anomaly.add_residual_scores(numbered, layout)
    return scores.select(*_FORECAST_KEY, "row_no", "residual", "score")


def anomaly_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each model's anomaly thresholds, save them and read them back."""
    warehouse = Warehouse.for_run(spark, "anomaly_thresholds")
    save_thresholds(
        warehouse, anomaly.learn_thresholds(*_sequence_scores(spark, data_dir))
    )
    return load_thresholds(warehouse)


def anomaly_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's thresholds from per-engine scores without ranking them."""
    return anomaly.estimate_thresholds(
        residual_scores_per_engine(spark, data_dir), ["model_id"]
    )


def residual_anomaly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count residuals by anomaly level per model and engine, using each model's thresholds."""
    scores, layout = _sequence_scores(spark, data_dir)
    return anomaly.count_anomaly_levels(
        scores, anomaly.learn_thresholds(scores, layout), layout
    )


def window_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly score at each cycle from the rolling volatility of the forecasts."""
    with_volatility = anomaly.rolling_volatility(
        *_load_forecasts_per_engine(spark, data_dir)
    )
    return project(
        with_model_thresholds(
            with_volatility, read_table(spark, data_dir, "model_registry")
        ),
        *_FORECAST_KEY,
        window_size="forecast_count",
        forecast="greatest(predicted_rul, 0D)",
        volatility="volatility",
        anomaly_score="volatility / score_scale",
    )
