"""Evaluation and comparison of previously trained models on their holdout predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import evaluation
from wearline.operators.anomaly import clean_forecasts
from wearline.operators.blend import blend_weights
from wearline.operators.evaluation import clean_probabilities
from wearline.sources.tables import read_table

_MODEL_KEYS = ["model_id"]


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_predictions")


def _compute_auc(predictions: DataFrame) -> DataFrame:
    layout = evaluation.probability_layout(predictions, _MODEL_KEYS)
    return evaluation.compute_auc(clean_probabilities(predictions), layout)


def _scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = _read_predictions(spark, data_dir)
    registry = read_table(spark, data_dir, "model_registry")
    return evaluation.model_scorecards(
        clean_forecasts(predictions), _compute_auc(predictions), registry
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for each model's remaining useful life (RUL) forecasts."""
    return evaluation.regression_metrics(
        clean_forecasts(_read_predictions(spark, data_dir)), _MODEL_KEYS
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's failure confusion matrix, precision, recall, F1 and losses."""
    return evaluation.classification_metrics(
        clean_probabilities(_read_predictions(spark, data_dir)), _MODEL_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, counting ties as 0.5."""
    return _compute_auc(_read_predictions(spark, data_dir)).select(
        "model_id", "positives", "negatives", "auc_roc"
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.003, without ranking the rows."""
    return evaluation.estimate_roc_auc(
        clean_probabilities(_read_predictions(spark, data_dir)), _MODEL_KEYS
    )


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall AUC, which is useful when failures are rare."""
    return _compute_auc(_read_predictions(spark, data_dir)).select(
        "model_id", "positives", "cut_count", "auc_pr"
    )


def model_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten models for each of the forecast and failure tasks."""
    return evaluation.leaderboards(_scorecards(spark, data_dir))


def baseline_vs_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline model with the best challenger and report the winner per metric."""
    return evaluation.compare_roles(_scorecards(spark, data_dir))


def stacked_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the optimal non-negative weights for a stacked ensemble of all forecast models."""
    return blend_weights(_read_predictions(spark, data_dir))
