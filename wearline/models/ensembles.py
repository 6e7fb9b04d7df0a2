"""Wrappers for JVM-only MLlib APIs, mainly for assembling trees into a boosted model.

PySpark creates a Python wrapper for every tree when it lists a model's parameters, which takes
longer than training the trees. The subclasses here wrap trees lazily.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple, Self

import numpy as np
from pyspark import SparkContext
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegressionModel,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from wearline.config import BoostingSettings
from wearline.frames import project
from wearline.functions.numbers import double
from wearline.models.matrices import Matrices

_TREE_CLASS = "org.apache.spark.ml.regression.DecisionTreeRegressionModel"

# MLlib's target sample size for computing split thresholds.
_SAMPLED_ROWS = 10_000


def _java(name: str):
    return getattr(SparkContext._gateway.jvm, name)


def _scala_object(name: str):
    return getattr(_java(f"{name}$"), "MODULE$")


def _java_array(element_type, values: Sequence):
    array = SparkContext._gateway.new_array(element_type, len(values))
    for i, value in enumerate(values):
        array[i] = value
    return array


def drop_training_summary(model: Model) -> Model:
    """Drop a model's training summary, whose SparkSession cannot always be serialised for tasks."""
    if isinstance(model, HasTrainingSummary):
        model._java_obj.setSummary(_java("scala.Option").empty())
    return model


def build_logistic_model(
    coefficients: np.ndarray, intercept: float
) -> LogisticRegressionModel:
    """Build a binary MLlib logistic regression model from its coefficients and intercept."""
    values = _java_array(_java("double"), coefficients.tolist())
    vector = _java("org.apache.spark.ml.linalg.DenseVector")(values)
    model_class = _java("org.apache.spark.ml.classification.LogisticRegressionModel")
    return LogisticRegressionModel(
        model_class(f"logistic_{uuid.uuid4().hex}", vector, intercept)
    )


class _LazyTreesMixin:
    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return [DecisionTreeRegressionModel(tree) for tree in self._call_java("trees")]


class Forest(_LazyTreesMixin, RandomForestRegressionModel):
    @classmethod
    def of_trees(cls, trees: Sequence) -> Self:
        """Build a random forest model that averages trees created by a `TreeAssembler`."""
        model_class = _java(
            "org.apache.spark.ml.regression.RandomForestRegressionModel"
        )
        java_trees = _java_array(_java(_TREE_CLASS), trees)
        return cls(
            model_class(
                f"forest_{uuid.uuid4().hex}", java_trees, trees[0].numFeatures()
            )
        )


class ForestEstimator(RandomForestRegressor):
    def _create_model(self, java_model) -> Forest:
        return Forest(java_model)


class Ensemble(_LazyTreesMixin):
    """A boosted model. Once saved, it can also be loaded by MLlib's own class in any language."""

    java_class: str

    def first_rounds(self, rounds: int) -> Self:
        """Return a copy truncated to `rounds` trees. The constructor is only exposed in the JVM."""
        trees = SparkContext._gateway.new_array(_java(_TREE_CLASS), rounds)
        _java("java.lang.System").arraycopy(self._java_obj.trees(), 0, trees, 0, rounds)
        weights = _java("java.util.Arrays").copyOf(self._java_obj.treeWeights(), rounds)
        return self._assembled(trees, weights, self)

    @classmethod
    def of_trees(cls, trees: Sequence, estimator: Estimator) -> Self:
        """Build a boosted model from `TreeAssembler` trees, using the parameters of `estimator`."""
        weights = [1.0] + [estimator.getStepSize()] * (len(trees) - 1)
        return cls._assembled(
            _java_array(_java(_TREE_CLASS), trees),
            _java_array(_java("double"), weights),
            estimator,
        )

    @classmethod
    def _assembled(cls, trees, weights, param_source: Estimator | Model) -> Self:
        model = cls(
            _java(cls.java_class)(f"boosted_{uuid.uuid4().hex}", trees, weights)
        )
        for name in ("maxIter", "stepSize", "maxDepth", "minInstancesPerNode", "seed"):
            model.set(model.getParam(name), param_source.getOrDefault(name))
        return model

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(_java(cls.java_class).load(path))


class RegressionEnsemble(Ensemble, GBTRegressionModel):
    java_class = "org.apache.spark.ml.regression.GBTRegressionModel"


class ClassificationEnsemble(Ensemble, GBTClassificationModel):
    java_class = "org.apache.spark.ml.classification.GBTClassificationModel"


class RegressionEstimator(GBTRegressor):
    def _create_model(self, java_model) -> RegressionEnsemble:
        return RegressionEnsemble(java_model)


class ClassificationEstimator(GBTClassifier):
    def _create_model(self, java_model) -> ClassificationEnsemble:
        return ClassificationEnsemble(java_model)


def _extract_instances(dataset: DataFrame):
    params = _java("org.apache.spark.ml.regression.GBTRegressor")().setWeightCol(
        "weight"
    )
    extract = _scala_object("org.apache.spark.ml.util.DatasetUtils").extractInstances
    return extract(params, dataset._jdf, _java("scala.Option").empty())


def _build_tree_metadata(dataset: DataFrame, settings: BoostingSettings, max_bins: int):
    strategy_class = _java("org.apache.spark.mllib.tree.configuration.Strategy")
    strategy = strategy_class.defaultStrategy("Regression")
    strategy.setMaxBins(max_bins)
    return _java("org.apache.spark.ml.tree.impl.DecisionTreeMetadata").buildMetadata(
        _extract_instances(dataset),
        strategy,
        1,
        str(float(settings.feature_share_per_split)),
    )


def _sampled_ids(df: DataFrame, fraction: float, seed: int) -> np.ndarray:
    """Return the `monotonically_increasing_id` of each row MLlib would sample to find splits."""
    ids = df.select(monotonically_increasing_id())._jdf
    spark = df.sparkSession
    rng = _java("org.apache.spark.util.random.XORShiftRandom")(seed)
    sample_rdd = ids.javaRDD().sample(False, fraction, rng.nextInt())
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, ids.schema()), spark
    )
    return np.array([row_id for (row_id,) in sample_df.collect()])


class SplitCandidates:
    """The split thresholds and per-node feature subsets MLlib's boosting would use for a dataset.

    MLlib computes thresholds from a sample. If the same rows are also passed as `matrices`, only
    the rows in that exact sample are converted to vectors.
    """

    def __init__(
        self,
        dataset: DataFrame,
        settings: BoostingSettings,
        max_bins: int,
        matrices: Matrices | None = None,
    ) -> None:
        spark = dataset.sparkSession
        # Use zero vectors: features are costly to compute and not needed for counts or weights.
        zero_rows = [(Vectors.sparse(len(dataset.first().features), {}),)]
        zeros_df = broadcast(spark.createDataFrame(zero_rows, ["features"]))
        metadata = _build_tree_metadata(
            dataset.drop("features").crossJoin(zeros_df), settings, max_bins
        )
        fraction = max(max_bins * max_bins, _SAMPLED_ROWS) / metadata.numExamples()
        if matrices and fraction < 1:
            dataset = matrices.picked(_sampled_ids(dataset, fraction, settings.seed))
            # Build metadata from dummy rows that have the sample's expected total weight and are
            # too few for MLlib to sample again.
            weight_expr = (
                f"if(id = 0, {double(fraction * metadata.weightedNumExamples())}, 0D)"
            )
            dummy_df = project(
                spark.range(0, max_bins, 1, 1), label="0D", weight=weight_expr
            )
            metadata = _build_tree_metadata(
                dummy_df.crossJoin(zeros_df), settings, max_bins
            )
        forest = _scala_object("org.apache.spark.ml.tree.impl.RandomForest")
        feature_splits = forest.findSplits(
            _extract_instances(dataset), metadata, settings.seed
        )
        self.thresholds = [
            np.array([split.threshold() for split in splits])
            for splits in feature_splits
        ]
        self._per_node = metadata.numFeaturesPerNode()
        self._seed = settings.seed

    def draws(self, round_index: int) -> Iterator[list[int]]:
        """Yield a random feature subset for each successive node in the given round (0-based)."""
        rng = _java("java.util.Random")(self._seed + round_index)
        features = _scala_object("scala.collection.immutable.Range").apply(
            0, len(self.thresholds)
        )
        sample = _scala_object(
            "org.apache.spark.util.random.SamplingUtils"
        ).reservoirSampleAndCount
        class_tag = _scala_object("scala.reflect.ClassTag").Int()
        array_to_string = _java("java.util.Arrays").toString
        while True:
            sampled = sample(
                features.iterator(), self._per_node, rng.nextLong(), class_tag
            )
            yield json.loads(array_to_string(sampled._1()))


class NodeStats(NamedTuple):
    """A node's example count, total weight, and weighted sums of targets and squared targets.

    The deepest leaves are never scanned, so their `squares` are NaN. Predictions are unaffected.
    """

    rows: float
    weight: float
    total: float
    squares: float

    @property
    def mean(self) -> float:
        return self.total / self.weight

    @property
    def variance(self) -> float:
        return (self.squares - self.total * self.mean) / self.weight


class TreeAssembler:
    """Builds MLlib trees from nodes keyed by ID: the root is 1, n has children 2n and 2n + 1."""

    def __init__(self, thresholds: Sequence[np.ndarray]) -> None:
        self._thresholds = thresholds
        self._leaf, self._fork, self._split, self._summary = (
            _java(f"org.apache.spark.{name}")
            for name in (
                "ml.tree.LeafNode",
                "ml.tree.InternalNode",
                "ml.tree.ContinuousSplit",
                "mllib.tree.impurity.VarianceCalculator",
            )
        )
        self._double = _java("double")

    def tree(
        self,
        splits: Mapping[int, tuple[int, int]],
        gains: Mapping[int, float],
        node_stats: Mapping[int, NodeStats],
    ):
        def build_node(node_id: int):
            stats = node_stats[node_id]
            summary = self._summary(
                _java_array(self._double, stats[1:]), int(stats.rows)
            )
            if node_id not in splits:
                return self._leaf(stats.mean, stats.variance, summary)
            feature, split_bin = splits[node_id]
            split = self._split(feature, float(self._thresholds[feature][split_bin]))
            children = build_node(2 * node_id), build_node(2 * node_id + 1)
            return self._fork(
                stats.mean, stats.variance, gains[node_id], *children, split, summary
            )

        return _java(_TREE_CLASS)(
            f"tree_{uuid.uuid4().hex}", build_node(1), len(self._thresholds)
        )
