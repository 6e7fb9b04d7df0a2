"""The training job: examples, models, validation metrics, anomaly thresholds, and the run log."""

from __future__ import annotations

import json
import logging
import math
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wearline.config import TASKS, Thresholds, TrainingSettings
from wearline.frames import (
    aggregate,
    extend,
    literal_frame,
    collect_single_row,
    project,
)
from wearline.functions.numbers import double
from wearline.functions.readings import failure_label
from wearline.jobs.features import store_features
from wearline.jobs.ingest import load_training_lines
from wearline.models.boosting import (
    BoostedModel,
    BoostingResult,
    apply_model,
    train_boosted_model,
    feature_vector,
)
from wearline.models.matrices import Chunk, Matrices
from wearline.models.store import ModelStore
from wearline.operators import anomaly, evaluation
from wearline.operators.cleaning import (
    READING_KEY,
    clean_readings,
    clean_series,
    engine_layout,
    engine_lifetimes,
)
from wearline.operators.feature_matrices import build_chunk_matrices
from wearline.operators.features import compute_chunk_features
from wearline.operators.series import SeriesLayout
from wearline.operators.split import assign_split
from wearline.operators.stretches import pack_chunks
from wearline.session import (
    checkpointed,
    release_checkpoint,
    release_earlier_shuffles,
    release_shuffles,
    run_concurrently,
)
from wearline.sources.alert_log import AlertLog
from wearline.sources.batch_tables import BatchTable
from wearline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = (
    "run_id string, run_name string, parameters map<string, string>, "
    "metrics map<string, double>, tags map<string, string>"
)

TRAINING_SETTING = "spark.wearline.training"

# Training makes many passes over the examples, so use several partitions that fit in memory. MLlib
# samples split points per partition, so the partition count must not depend on the cluster.
_MIN_PARTITIONS = 8
_MIN_ROWS = 3_000
_MOST_ROWS = 200_000

# Longer chunks would save little extra space and shuffle less evenly.
_CHUNK_ROWS = 64

# A tree learner caches four bytes per feature value, so this many values take 128 MB per fit.
_MAX_CONCURRENT_VALUES = 32_000_000


@dataclass(frozen=True)
class TrainingData:
    """Examples (key, `split`, `rul`, `failure`, `features` vector) and their settings.

    Only the chunks in `stretches` are materialized. Each pass recomputes the same examples from
    them, in the same order.
    """

    examples: DataFrame
    training_rows: int
    settings: TrainingSettings
    stretches: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.examples.filter("split = 'train'")

    @property
    def val(self) -> DataFrame:
        return self.examples.filter("split = 'val'")

    def matrices(self, label: str, weight: str = "1D") -> Matrices:
        """Return `train` as matrices. `label` and `weight` are SQL over `rul` or `failure`."""
        spec = self.settings.features
        columns = self.settings.feature_columns
        failure_labels = f"transform(readings.rul, rul -> {failure_label('rul', spec.failure_horizon)})"
        chunks_df = project(
            self.stretches.filter("split = 'train'"),
            "readings",
            "earlier",
            "first_position",
            labels=f"zip_with(readings.rul, {failure_labels}, (rul, failure) -> {label})",
            weights=f"zip_with(readings.rul, {failure_labels}, (rul, failure) -> {weight})",
        )

        def unpack_batch(batch: pa.RecordBatch) -> Iterator[Chunk]:
            labels, weights = (
                batch[name].flatten().to_numpy() for name in ("labels", "weights")
            )
            for matrix, indices in build_chunk_matrices(batch, spec, columns):
                yield matrix, labels[indices], weights[indices]

        return Matrices(chunks_df, unpack_batch)

    def run_fits(self, *fits: Callable[[], object]) -> list:
        """Run the fits, concurrently only if the dataset is small, and return results in order.

        Each fit caches its own binned copy of the examples and reads it once per level of every
        tree. Large copies would evict one another from memory and spill to the executors' disks.
        """
        if (
            self.training_rows * len(self.settings.feature_columns)
            > _MAX_CONCURRENT_VALUES
        ):
            return [fit() for fit in fits]
        return run_concurrently(self.examples.sparkSession, *fits)


@dataclass(frozen=True)
class TrainingResult:
    """The result of training one task. Only the forecast model has thresholds."""

    model: BoostedModel
    fit: BoostingResult
    seconds: float
    metrics: dict[str, float]
    thresholds: Thresholds | None


def _checkpoint_and_clean_up(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and delete the shuffle files left over from computing them."""
    release_earlier_shuffles(rows)
    checkpointed_df = checkpointed(rows)
    release_shuffles(rows)
    return checkpointed_df


def split_engines(
    raw_df: DataFrame, settings: TrainingSettings, length_threshold: int
) -> DataFrame:
    """Return a checkpointed split of engines with more than `length_threshold` clean readings."""
    spec = settings.features
    lifetimes_df = engine_lifetimes(clean_readings(raw_df, [], spec.measurements), spec)
    engines_df = lifetimes_df.filter(f"clean_readings > {length_threshold}").select(
        "engine_id", "feature_rows"
    )
    split = assign_split(
        _checkpoint_and_clean_up(engines_df),
        settings.validation_share,
        settings.split_seed,
    )
    return checkpointed(split)


def count_training_rows(split: DataFrame) -> int:
    """Count the feature rows in the training split, raising `ValueError` if there are none."""
    (row_count,) = aggregate(
        split.filter("split = 'train'"), [], rows="sum(feature_rows)"
    ).first()
    if not row_count:
        raise ValueError("Training needs at least two engines with enough readings")
    return row_count


def choose_chunk_length(training_rows: int) -> int:
    """Return the examples per chunk. Small datasets use 1, as too few chunks shuffle poorly."""
    return _CHUNK_ROWS if training_rows > _MOST_ROWS else 1


def choose_partition_count(training_rows: int, min_partitions: float) -> int:
    """Return the partition count: `min_partitions`, or more if those would be too large."""
    return math.ceil(max(min_partitions, training_rows / _MOST_ROWS))


def shuffle_and_checkpoint(rows: DataFrame, tasks: int) -> DataFrame:
    """Shuffle rows evenly and deterministically by a hash of engine and cycle, then checkpoint."""
    hashed_df = extend(rows, _place=f"xxhash64({', '.join(READING_KEY)})")
    shuffled_df = hashed_df.repartition(tasks, "_place")
    return _checkpoint_and_clean_up(
        shuffled_df.sortWithinPartitions("_place").drop("_place")
    )


def _build_training_data(
    clean_df: DataFrame,
    split: DataFrame,
    layout: SeriesLayout,
    settings: TrainingSettings,
) -> TrainingData:
    spec = settings.features
    row_count = count_training_rows(split)
    assignments_df = split.select("engine_id", "split")
    chunk_length = choose_chunk_length(row_count)
    chunks_df = pack_chunks(
        clean_df,
        layout,
        assignments_df,
        spec.sensors,
        chunk_length,
        spec.warm_up,
        spec.look_back,
        spec.rul_cap,
    )
    shuffled_df = shuffle_and_checkpoint(
        chunks_df,
        choose_partition_count(row_count, min(_MIN_PARTITIONS, row_count / _MIN_ROWS)),
    )
    failure = expr(failure_label("rul", spec.failure_horizon)).alias("failure")
    examples_df = compute_chunk_features(shuffled_df, spec, "split").select(
        *READING_KEY, "rul", failure, feature_vector(settings.feature_columns), "split"
    )
    return TrainingData(examples_df, row_count, settings, shuffled_df)


def get_session_settings(spark: SparkSession) -> TrainingSettings:
    """Return the default training settings with any JSON overrides from the session config."""
    return TrainingSettings.from_dict(
        json.loads(spark.conf.get(TRAINING_SETTING, "{}"))
    )


def prepare_readings(
    raw_df: DataFrame, settings: TrainingSettings | None = None
) -> TrainingData:
    """Build training data from the raw readings of failed engines."""
    settings = settings or get_session_settings(raw_df.sparkSession)
    spec = settings.features
    (clean_df, layout), split = run_concurrently(
        raw_df.sparkSession,
        lambda: clean_series(raw_df, spec.sensors, spec.measurements),
        lambda: split_engines(raw_df, settings, spec.warm_up),
    )
    return _build_training_data(clean_df, split, layout, settings)


def prepare_lines(
    raw_lines_df: DataFrame,
    warehouse: Warehouse,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingData:
    """Build training data from run-to-failure lines, writing labelled, feature and split tables."""
    labelled_df = load_training_lines(raw_lines_df, warehouse, settings.features)
    layout = engine_layout(labelled_df)
    store_features(labelled_df, layout, warehouse, settings.features, split_by=settings)
    return _build_training_data(
        labelled_df, warehouse.read("engine_split"), layout, settings
    )


def predict_validation_set(task: str, model, data: TrainingData) -> DataFrame:
    """Checkpoint and return the key, `actual_rul` and MLlib prediction for each validation row."""
    predictions_df = apply_model(task, model, data.val)
    return checkpointed(
        predictions_df.drop("features", "split").withColumnRenamed("rul", "actual_rul")
    )


def compute_validation_metrics(
    task: str, predictions_df: DataFrame
) -> dict[str, float]:
    """Compute the regression or classification metrics reported for the task."""
    if task == "forecast":
        return collect_single_row(
            evaluation.regression_metrics(predictions_df), "rmse", "mae", "r2"
        )
    layout = evaluation.probability_layout(predictions_df)
    positive = "(failure = 1)"
    auc_df = evaluation.compute_auc(predictions_df, layout, positive)
    classification_df = evaluation.classification_metrics(
        predictions_df, positive=positive
    )
    return collect_single_row(auc_df, "auc_roc") | collect_single_row(
        classification_df, "f1", "precision", "recall"
    )


def learn_thresholds(forecasts_df: DataFrame, window: int) -> Thresholds:
    """Learn anomaly thresholds for one forecast model from its validation residuals."""
    layout = anomaly.per_model_layout(forecasts_df, [])
    thresholds_df = anomaly.learn_thresholds(
        anomaly.sequence_scores(forecasts_df, layout, window), layout
    )
    return Thresholds(**collect_single_row(thresholds_df.drop("score_count")))


def review_training(warehouse: Warehouse) -> DataFrame:
    """Return every example from the last run on text lines, with its saved release's predictions.

    Validation rows also have the residual `score` from which the two thresholds were learned.
    """
    store = ModelStore(warehouse)
    release = store.serving()
    settings = TrainingSettings.from_dict(store.manifest()["settings"])

    def predict_split(split_name: str) -> DataFrame:
        examples_df = extend(
            warehouse.read(f"{split_name}_split"),
            split=repr(split_name),
            failure=failure_label("rul", release.features.failure_horizon),
            inputs=f"array({', '.join(settings.feature_columns)})",
        )
        predictions_df = release.predict(
            examples_df, *READING_KEY, "split", "rul", "failure", "inputs"
        )
        return predictions_df.withColumnRenamed("inputs", "features")

    val_df = checkpointed(predict_split("val"))
    forecasts_df = project(val_df, *READING_KEY, "predicted_rul", actual_rul="rul")
    layout = anomaly.per_model_layout(forecasts_df, [])
    scores_df = anomaly.sequence_scores(forecasts_df, layout, settings.residual_window)
    scored_val_df = val_df.join(scores_df, list(READING_KEY), "left")
    return extend(
        scored_val_df.unionByName(predict_split("train"), allowMissingColumns=True),
        warning_threshold=double(release.thresholds.warning),
        critical_threshold=double(release.thresholds.critical),
    )


def get_run_log_table(warehouse: Warehouse) -> BatchTable:
    """Return the run log table, which has one record per trained model."""
    return BatchTable(
        warehouse, "training_runs", f"{RUN_LOG_SCHEMA}, logged_at timestamp"
    )


def read_run_log_entries(warehouse: Warehouse) -> DataFrame:
    """Read the run log, unpivoted to one row per parameter, metric and tag."""
    stack_expr = """stack(3, 'parameter', parameters,
        'metric', cast(metrics AS map<string, string>), 'tag', tags)"""
    unpivoted_df = (
        get_run_log_table(warehouse)
        .read()
        .selectExpr("*", f"{stack_expr} AS (kind, entries)")
    )
    return unpivoted_df.selectExpr(
        "run_id", "run_name", "logged_at", "kind", "explode(entries)"
    )


def train_models(
    data: TrainingData,
    warehouse: Warehouse,
    tasks: Sequence[str] = TASKS,
    log_run: bool = True,
) -> dict[str, TrainingResult]:
    """Train, save and publish the models for `tasks`, leaving any other model unchanged."""
    with ModelStore(warehouse).training_claim():
        return _train(data, warehouse, tasks, log_run)


def train_for_serving(
    raw_df: DataFrame, warehouse: Warehouse, tasks: Sequence[str] = TASKS
) -> dict[str, TrainingResult]:
    """Train on raw readings without `cycle_norm`, as engine lifetime is unknown at serving time."""
    data = prepare_readings(
        raw_df, replace(get_session_settings(raw_df.sparkSession), use_cycle_norm=False)
    )
    try:
        return train_models(data, warehouse, tasks)
    finally:
        release_checkpoint(data.stretches)


def train_from_lines(
    raw_lines_df: DataFrame,
    warehouse: Warehouse,
    settings: TrainingSettings | None = None,
    tasks: Sequence[str] = TASKS,
    log_run: bool = True,
) -> dict[str, TrainingResult]:
    """Run the job end to end, from raw text lines to a warehouse that is ready for scoring."""
    settings = settings or get_session_settings(warehouse.spark)
    with ModelStore(warehouse).training_claim():
        AlertLog(warehouse).create()
        return _train(
            prepare_lines(raw_lines_df, warehouse, settings), warehouse, tasks, log_run
        )


def _train(
    data: TrainingData, warehouse: Warehouse, tasks: Sequence[str], log_run: bool
) -> dict[str, TrainingResult]:
    if not tasks or len(set(tasks) & set(TASKS)) != len(tasks):
        raise ValueError(f"Choose the models to train from {TASKS}, not {tasks}")
    store = ModelStore(warehouse)
    run_id = uuid.uuid4().hex
    store.check_compatible(tasks, data.settings.features)
    trainers = [partial(_train_task, task, data, store, run_id) for task in tasks]
    results = dict(zip(tasks, data.run_fits(*trainers)))
    if log_run:
        _log_run(run_id, results, data, warehouse)
    store.publish(run_id, tasks, data.settings)
    warehouse.save_document("training_output", group_metrics_by_section(results))
    return results


def _train_task(
    task: str, data: TrainingData, store: ModelStore, run_id: str
) -> TrainingResult:
    start_time = time.perf_counter()
    fit = train_boosted_model(
        task, data.train, data.val, data.settings.boosting, data.matrices
    )
    seconds = time.perf_counter() - start_time
    model = BoostedModel(task, fit.best, tuple(data.settings.feature_columns))
    predictions_df = predict_validation_set(task, fit.best, data)
    window = data.settings.residual_window
    metrics, thresholds, _ = run_concurrently(
        predictions_df.sparkSession,
        lambda: compute_validation_metrics(task, predictions_df),
        lambda: (
            learn_thresholds(predictions_df, window) if task == "forecast" else None
        ),
        lambda: store.save_model(run_id, model),
    )
    release_checkpoint(predictions_df)
    store.save_figures(run_id, task, metrics, thresholds)
    log.info(
        "Trained the %s model in %.1f s: %d trees, %s",
        task,
        seconds,
        fit.best_round,
        metrics,
    )
    return TrainingResult(model, fit, seconds, metrics, thresholds)


def _log_run(
    run_id: str,
    results: Mapping[str, TrainingResult],
    data: TrainingData,
    warehouse: Warehouse,
) -> None:
    settings = data.settings
    parameters = asdict(settings.boosting) | {
        "training_rows": data.training_rows,
        "features": len(settings.feature_columns),
        "validation_share": settings.validation_share,
        "split_seed": settings.split_seed,
    }
    records = [
        {
            "run_id": run_id,
            "run_name": f"{task}_model",
            "parameters": parameters | {"trees_kept": result.fit.best_round},
            "metrics": result.metrics | {"training_seconds": result.seconds},
            "tags": {"task": task, "model_type": "boosted_trees"},
        }
        for task, result in results.items()
    ]
    records_df = literal_frame(warehouse.spark, RUN_LOG_SCHEMA, records)
    get_run_log_table(warehouse).append(
        extend(records_df, logged_at="current_timestamp()")
    )


def group_metrics_by_section(
    results: Mapping[str, TrainingResult],
) -> dict[str, dict[str, float]]:
    """Group a run's metrics into one section per model, plus one for any learned thresholds."""
    section_metrics = {task: result.metrics for task, result in results.items()}
    if "forecast" in results:
        section_metrics["thresholds"] = asdict(results["forecast"].thresholds)
    return section_metrics


def section_metrics_to_df(
    spark: SparkSession, figures: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Convert `group_metrics_by_section` output to rows of `section`, `metric` and `value`."""
    records = [
        {"section": section, "metric": metric, "value": value}
        for section, metrics in figures.items()
        for metric, value in metrics.items()
    ]
    return literal_frame(spark, "section string, metric string, value double", records)
