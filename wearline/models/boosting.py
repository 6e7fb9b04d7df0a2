"""Gradient-boosted MLlib models for the forecast and failure tasks, with early stopping."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from wearline.config import BoostingSettings
from wearline.frames import project
from wearline.functions.numbers import double
from wearline.models.ensembles import (
    ClassificationEnsemble,
    ClassificationEstimator,
    Ensemble,
    RegressionEnsemble,
    RegressionEstimator,
)
from wearline.models.histogram_boosting import grow_trees
from wearline.models.matrices import Matrices

# Takes SQL expressions for the label and weight, and returns the training examples as matrices.
MatrixSource = Callable[[str, str], Matrices]

_INITIAL_PATIENCE_MULTIPLIER = 4

# MLlib's built-in estimator is faster up to this row count: its tasks start faster than Python's.
_MOST_UNPACKED_ROWS = 1_000_000


class SquaredError:
    """Objective for the forecast task: least-squares regression of remaining useful life."""

    output = "predicted_rul"
    label = "double(rul)"
    learner_class = RegressionEstimator
    ensemble_class = RegressionEnsemble

    def estimate(self) -> Column:
        return col("prediction")

    def weight(self, settings: BoostingSettings) -> str:
        return "1D"

    @staticmethod
    def targets(labels: np.ndarray, margins: np.ndarray | None) -> np.ndarray:
        return labels if margins is None else 2 * (labels - margins)

    def error_curve(self, ensemble: Ensemble, dataset: DataFrame) -> list[float]:
        return [
            math.sqrt(mse) for mse in ensemble.evaluateEachIteration(dataset, "squared")
        ]


class LogLoss:
    """Objective for the failure task: predict the probability of failure within the horizon."""

    output = "failure_probability"
    label = "double(failure)"
    learner_class = ClassificationEstimator
    ensemble_class = ClassificationEnsemble

    def estimate(self) -> Column:
        return vector_to_array("probability")[1]

    def weight(self, settings: BoostingSettings) -> str:
        return f"if(failure = 1, {double(settings.positive_weight)}, 1D)"

    @staticmethod
    def targets(labels: np.ndarray, margins: np.ndarray | None) -> np.ndarray:
        signs = 2 * labels - 1
        return (
            signs if margins is None else 4 * signs / (1 + np.exp(2 * signs * margins))
        )

    def error_curve(self, ensemble: Ensemble, dataset: DataFrame) -> list[float]:
        return [deviance / 2 for deviance in ensemble.evaluateEachIteration(dataset)]


OBJECTIVES = {"forecast": SquaredError(), "failure": LogLoss()}


def feature_vector(feature_columns: Sequence[str]) -> Column:
    """Assemble columns into an MLlib vector in the given order, regardless of schema order."""
    return array_to_vector(expr(f"array({', '.join(feature_columns)})")).alias(
        "features"
    )


def apply_model(
    task: str, model, rows: DataFrame, output: str | None = None
) -> DataFrame:
    """Add a fitted MLlib model's predictions to a DataFrame with a `features` vector column."""
    objective = OBJECTIVES[task]
    predictions = model.transform(rows).withColumn(
        output or objective.output, objective.estimate()
    )
    return predictions.drop("rawPrediction", "probability", "prediction")


@dataclass(frozen=True)
class BoostedModel:
    """A trained ensemble and its ordered feature columns."""

    task: str
    ensemble: Ensemble
    feature_columns: tuple[str, ...]

    def predict(self, features: DataFrame, *kept: str) -> DataFrame:
        """The `kept` columns and `predicted_rul` or `failure_probability` for each feature row."""
        return predict_all(features, {OBJECTIVES[self.task].output: self}, kept)


def predict_all(
    features: DataFrame, models: dict[str, BoostedModel], kept: Sequence[str]
) -> DataFrame:
    """Return the `kept` columns plus one prediction per model, reusing shared feature vectors."""
    feature_sets = list(
        dict.fromkeys(model.feature_columns for model in models.values())
    )
    vectors = [
        feature_vector(cols).alias(f"_vector{i}") for i, cols in enumerate(feature_sets)
    ]
    df = features.select(*kept, *vectors)
    for output, model in models.items():
        df = df.withColumn(
            "features", col(f"_vector{feature_sets.index(model.feature_columns)}")
        )
        df = apply_model(model.task, model.ensemble, df, output)
    return df.select(*kept, *models)


@dataclass(frozen=True)
class BoostingResult:
    """The ensembles at the best and stopping rounds, and the validation errors up to the latter."""

    best: Ensemble
    grown: Ensemble
    val_errors: list[float]
    best_round: int


def find_stopping_point(errors: Sequence[float], patience: int) -> tuple[int, int]:
    """Apply early stopping to validation errors and return the best and last rounds (1-based)."""
    best_round = 1
    for current_round, error in enumerate(errors, start=1):
        if error < errors[best_round - 1]:
            best_round = current_round
        if current_round - best_round >= patience:
            return best_round, current_round
    return best_round, len(errors)


def error_curve(task: str, ensemble: Ensemble, examples: DataFrame) -> list[float]:
    """Compute the RMSE or log loss after each boosting round in a single pass."""
    objective = OBJECTIVES[task]
    return objective.error_curve(
        ensemble, project(examples, "features", label=objective.label)
    )


def is_large(training_rows: int) -> bool:
    """Return whether the training set is large enough to bypass MLlib's caching."""
    return training_rows > _MOST_UNPACKED_ROWS


@contextmanager
def _incremental_trainer(
    task: str, train: DataFrame, settings: BoostingSettings, source: MatrixSource | None
) -> Iterator[Callable[[int], Ensemble]]:
    """Yield a function that fits a model up to a given round. Call it with increasing rounds."""
    objective = OBJECTIVES[task]
    dataset = project(
        train, "features", label=objective.label, weight=objective.weight(settings)
    )
    estimator = objective.learner_class(
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy=str(float(settings.feature_share_per_split)),
        weightCol="weight",
        seed=settings.seed,
    )
    if not is_large(train.count()):
        yield lambda rounds: estimator.setMaxIter(rounds).fit(dataset).first_rounds(
            rounds
        )
        return

    matrices = source(objective.label, objective.weight(settings)) if source else None
    with closing(
        grow_trees(dataset, objective.targets, settings, matrices)
    ) as tree_iter:
        trees = []

        def fit_rounds(rounds: int) -> Ensemble:
            trees.extend(islice(tree_iter, rounds - len(trees)))
            return objective.ensemble_class.of_trees(
                trees, estimator.setMaxIter(rounds)
            )

        yield fit_rounds


def train_boosted_model(
    task: str,
    train: DataFrame,
    val: DataFrame,
    settings: BoostingSettings,
    source: MatrixSource | None = None,
) -> BoostingResult:
    """Train a boosted model on `features` and the task's label, with early stopping on `val`.

    MLlib's built-in early stopping has no patience parameter, so the number of rounds is doubled
    until patience is exhausted or the round limit is reached. Large datasets resume training, while
    small ones refit the same trees. Large training sets are read from `source`, if provided.
    """
    rounds = min(_INITIAL_PATIENCE_MULTIPLIER * settings.patience, settings.round_limit)
    with _incremental_trainer(task, train, settings, source) as fit_rounds:
        while True:
            model = fit_rounds(rounds)
            errors = error_curve(task, model, val)
            best, last = find_stopping_point(errors, settings.patience)
            if last - best >= settings.patience or rounds == settings.round_limit:
                return BoostingResult(
                    model.first_rounds(best),
                    model.first_rounds(last),
                    errors[:last],
                    best,
                )
            rounds = min(2 * rounds, settings.round_limit)
