"""Storage for trained models and the release manifests that identify the active ones.

    models/runs/<run>/<task>/   trees, feature_columns.json, metrics.json, thresholds.json
    models/releases/<n>.json    the run for each task; the highest-numbered release is active

A run only adds files, and publishes the next release as its last step. Models, feature lists and
thresholds therefore switch atomically, and a failed run leaves the active release unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from wearline.config import TASKS, FeatureSpec, Thresholds, TrainingSettings
from wearline.models.boosting import OBJECTIVES, BoostedModel, predict_all
from wearline.session import run_concurrently
from wearline.sources.warehouse import Warehouse


class ModelNotLoadedError(RuntimeError):
    """Raised when a prediction requires a model that has not been trained or loaded."""


@dataclass(frozen=True)
class Release:
    """A versioned set of models and thresholds used together for scoring."""

    models: Mapping[str, BoostedModel] = field(default_factory=dict)
    thresholds: Thresholds = Thresholds()
    features: FeatureSpec = FeatureSpec()
    number: int = 0

    def model(self, task: str) -> BoostedModel:
        if task not in self.models:
            raise ModelNotLoadedError(
                f"The {task} model is not trained or loaded. Train it first."
            )
        return self.models[task]

    def predict(self, features: DataFrame, *keep_columns: str) -> DataFrame:
        """The `kept` columns, `predicted_rul` and `failure_probability` for each feature row."""
        return predict_all(features, self.outputs, keep_columns)

    @property
    def outputs(self) -> dict[str, BoostedModel]:
        """Both models, keyed by output column."""
        return {OBJECTIVES[task].output: self.model(task) for task in TASKS}

    @property
    def uses_cycle_norm(self) -> bool:
        return any(
            "cycle_norm" in model.feature_columns for model in self.models.values()
        )


class ModelStore:
    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._files = warehouse.files
        self._root = warehouse.path("models")
        self._loaded: tuple[int, Release] = (0, Release())

    def training_claim(self) -> AbstractContextManager[None]:
        """Return the lock to hold during training. A concurrent run raises `LockHeldError`."""
        return self._files.claim(f"{self._root}/active")

    def save_model(self, run_id: str, model: BoostedModel) -> None:
        model_dir = self._folder(run_id, model.task)
        model.ensemble.save(f"{model_dir}/trees")
        self._files.write_json(
            f"{model_dir}/feature_columns.json", model.feature_columns
        )

    def save_figures(
        self, run_id: str, task: str, metrics: dict, thresholds: Thresholds | None
    ) -> None:
        model_dir = self._folder(run_id, task)
        self._files.write_json(f"{model_dir}/metrics.json", metrics)
        if thresholds:
            self._files.write_json(f"{model_dir}/thresholds.json", asdict(thresholds))

    def check_compatible(self, tasks: Sequence[str], features: FeatureSpec) -> None:
        """Raise `ValueError` if an active model that is not being retrained uses other features."""
        manifest = self.manifest()
        unchanged_tasks = sorted(manifest["runs"].keys() - set(tasks))
        if (
            unchanged_tasks
            and TrainingSettings.from_dict(manifest["settings"]).features != features
        ):
            raise ValueError(
                f"The {unchanged_tasks[0]} model uses other features; train both models together"
            )

    def publish(
        self, run_id: str, tasks: Sequence[str], settings: TrainingSettings
    ) -> None:
        """Publish the run's models and settings as a new release. Other tasks keep their models."""
        previous_manifest = self.manifest()
        release_number = previous_manifest["release"] + 1
        runs = previous_manifest["runs"] | dict.fromkeys(tasks, run_id)
        self._files.publish_json(
            f"{self._root}/releases/{release_number:08d}.json",
            {"release": release_number, "runs": runs, "settings": asdict(settings)},
        )

    def manifest(self) -> dict:
        """Return the active release's manifest, or an empty release 0 if none is published."""
        releases = [
            name
            for name in self._files.names(f"{self._root}/releases")
            if name.endswith(".json")
        ]
        if not releases:
            return {"release": 0, "runs": {}, "settings": {}}
        return self._files.read_json(f"{self._root}/releases/{releases[-1]}")

    def settings(self) -> TrainingSettings:
        """Return the active release's training settings or the defaults, without loading models."""
        return TrainingSettings.from_dict(self.manifest()["settings"])

    def current(self) -> Release:
        """Return the active release, cached until a new one is published."""
        manifest = self.manifest()
        if manifest["release"] != self._loaded[0]:
            runs = manifest["runs"]
            settings = TrainingSettings.from_dict(manifest["settings"])
            loaders = [
                partial(self._load_model, run_id, task) for task, run_id in runs.items()
            ]
            release = Release(
                dict(zip(runs, run_concurrently(self._spark, *loaders))),
                self._load_thresholds(runs.get("forecast"))
                or settings.default_thresholds,
                settings.features,
                manifest["release"],
            )
            self._loaded = (manifest["release"], release)
        return self._loaded[1]

    def serving(self) -> Release:
        """Return the active release, raising `ModelNotLoadedError` if either model is missing."""
        release = self.current()
        for task in TASKS:
            release.model(task)
        return release

    def tree_nodes(self, task: str) -> DataFrame:
        """Read the active model's nodes as `tree_no` and `feature_index` (null for leaves)."""
        model_dir = self._folder(self.manifest()["runs"][task], task)
        nodes_df = self._spark.read.parquet(f"{model_dir}/trees/data")
        feature_expr = "if(nodeData.leftChild >= 0, nodeData.split.featureIndex, NULL)"
        return nodes_df.selectExpr(
            "treeID AS tree_no", f"{feature_expr} AS feature_index"
        )

    def _folder(self, run_id: str, task: str) -> str:
        return f"{self._root}/runs/{run_id}/{task}"

    def _load_model(self, run_id: str, task: str) -> BoostedModel:
        model_dir = self._folder(run_id, task)
        ensemble = OBJECTIVES[task].ensemble_class.load(f"{model_dir}/trees")
        columns = self._files.read_json(f"{model_dir}/feature_columns.json")
        return BoostedModel(task, ensemble, tuple(columns))

    def _load_thresholds(self, run_id: str | None) -> Thresholds | None:
        path = f"{self._folder(run_id, 'forecast')}/thresholds.json"
        if run_id and self._files.exists(path):
            return Thresholds(**self._files.read_json(path))
        return None
