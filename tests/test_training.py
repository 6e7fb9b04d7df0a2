from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressionModel

from tests.builders import make_fleet_readings, make_df, collect_sorted_rows
from wearline.config import BoostingSettings, FeatureSpec
from wearline.jobs import training
from wearline.jobs.features import build_feature_table
from wearline.models.boosting import (
    apply_model,
    train_boosted_model,
    error_curve,
    find_stopping_point,
)
from wearline.models.importance import split_counts
from wearline.models.store import ModelStore
from wearline.sources.files import LockHeldError


def with_settings(data, **overrides):
    return replace(data, settings=replace(data.settings, **overrides))


def with_fast_boosting(data):
    return with_settings(data, boosting=BoostingSettings(round_limit=4, max_depth=2))


def collect_validation_predictions(data, result):
    predictions_df = apply_model(result.model.task, result.model.ensemble, data.val)
    return pd.DataFrame(
        collect_sorted_rows(predictions_df.drop("features"), "engine_id", "cycle")
    )


@pytest.mark.parametrize(
    ("errors", "best_and_last"),
    [
        ([5], (1, 1)),
        ([5, 4, 3], (3, 3)),
        ([5, 4, 4, 4, 1], (2, 4)),
        ([5, 6, 4, 7], (3, 4)),
    ],
)
def test_early_stopping_respects_patience_and_keeps_earliest_best_round(
    errors, best_and_last
):
    assert find_stopping_point(errors, patience=2) == best_and_last


def test_early_stopping_triggers_fifty_rounds_after_best_round(worn_fleet):
    one_tree = BoostingSettings(round_limit=1, max_depth=1)
    first_tree = train_boosted_model(
        "forecast", worn_fleet.train, worn_fleet.val, one_tree
    ).best
    # Use the first tree's predictions as labels, so later rounds only increase validation error.
    relabeled_df = apply_model(
        "forecast", first_tree, worn_fleet.val.drop("rul"), "rul"
    )
    fit = train_boosted_model(
        "forecast", worn_fleet.train, relabeled_df, replace(one_tree, round_limit=60)
    )
    assert (fit.best_round, len(fit.val_errors)) == (1, 51)
    assert (fit.best.treeWeights, fit.grown.treeWeights) == ([1], [1] + [0.05] * 50)


def test_training_continues_with_same_trees_while_error_decreases(worn_fleet):
    settings = BoostingSettings(round_limit=6, max_depth=2)
    single_fit, two_stage_fit = (
        train_boosted_model(
            "forecast",
            worn_fleet.train,
            worn_fleet.train,
            replace(settings, patience=patience),
        )
        for patience in (50, 1)
    )
    assert two_stage_fit.best_round == 6
    assert two_stage_fit.val_errors == pytest.approx(single_fit.val_errors)


def test_learning_rate_limits_error_reduction_after_first_round(worn_fleet, trained):
    errors = np.array(
        error_curve("forecast", trained[1]["forecast"].fit.grown, worn_fleet.train)
    )
    # MLlib's gradient is twice the residual, so a 0.05 learning rate cuts the error by at most 10%.
    assert ((0.9 <= errors[1:] / errors[:-1]) & (errors[1:] < errors[:-1])).all()


def test_review_training_checkpoints_only_validation_rows(spark, serving, monkeypatch):
    features_df = build_feature_table(
        make_df(spark, "readings", make_fleet_readings({1: 40, 2: 25})), serving
    )
    serving.replace("train_split", features_df.where("engine_id = 1"))
    serving.replace("val_split", features_df.where("engine_id = 2"))
    checkpoint_counts = []
    monkeypatch.setattr(
        training, "checkpointed", lambda df: checkpoint_counts.append(df.count()) or df
    )
    review_pdf = pd.DataFrame(collect_sorted_rows(training.review_training(serving)))
    assert (len(review_pdf), review_pdf.score.count(), checkpoint_counts) == (
        45,
        15,
        [15],
    )


def test_forecast_metrics_and_thresholds_use_validation_engines(worn_fleet, trained):
    result = trained[1]["forecast"]
    predictions = collect_validation_predictions(worn_fleet, result)
    residuals = predictions.rul - predictions.predicted_rul
    mse = (residuals**2).mean()
    assert predictions.engine_id.nunique() == 2
    assert result.metrics == pytest.approx(
        {
            "rmse": mse**0.5,
            "mae": residuals.abs().mean(),
            "r2": 1 - mse / predictions.rul.var(ddof=0),
        }
    )
    assert min(result.fit.val_errors) == pytest.approx(mse**0.5)
    assert mse**0.5 < 3

    rolling_stds = [
        np.std(residuals[max(0, n - 9) : n + 1], ddof=1) if n else 0
        for n in range(len(residuals))
    ]
    scores = residuals.abs() / [std if std >= 1e-9 else 1 for std in rolling_stds]
    expected = (*np.percentile(scores, [90, 98]), scores.mean(), scores.std(ddof=0))
    assert tuple(vars(result.thresholds).values()) == pytest.approx(expected)


def test_failure_metrics_use_validation_engines(worn_fleet, trained):
    result = trained[1]["failure"]
    predictions = collect_validation_predictions(worn_fleet, result)
    y_true = (predictions.rul <= 30).to_numpy()
    y_prob = predictions.failure_probability.to_numpy()
    y_pred = y_prob >= 0.5
    precision = y_true[y_pred].mean()
    recall = y_pred[y_true].mean()
    auc = (np.sign(y_prob[y_true, None] - y_prob[~y_true]).mean() + 1) / 2
    f1 = 2 * precision * recall / (precision + recall)
    assert result.metrics == pytest.approx(
        {"auc_roc": auc, "f1": f1, "precision": precision, "recall": recall}
    )
    log_loss = -np.log(np.where(y_true, y_prob, 1 - y_prob)).mean()
    assert min(result.fit.val_errors) == pytest.approx(log_loss)
    assert auc > 0.99 and recall > 0.9


def test_probability_equals_weighted_failure_rate_without_signal(worn_fleet):
    settings = BoostingSettings(round_limit=8, learning_rate=0.5, max_depth=0)
    negatives_df = worn_fleet.val.where("rul > 30")
    fit = train_boosted_model("failure", worn_fleet.train, negatives_df, settings)
    failure_count = worn_fleet.train.where("rul <= 30").count()
    weighted_rate = 3 * failure_count / (2 * failure_count + worn_fleet.train.count())
    prediction = apply_model("failure", fit.grown, negatives_df).first()
    assert prediction.failure_probability == pytest.approx(weighted_rate)


def test_saved_model_loads_in_mllib_and_split_counts_match(serving, trained):
    store = ModelStore(serving)
    model = trained[1]["forecast"].model
    loaded_model = GBTRegressionModel.load(
        f"{serving.root}/models/runs/{store.manifest()['runs']['forecast']}/forecast/trees"
    )
    debug_string = loaded_model.toDebugString
    count_rows = collect_sorted_rows(
        split_counts(store.tree_nodes("forecast"), model.feature_columns), "feature_no"
    )
    assert tuple(row["feature"] for row in count_rows) == model.feature_columns
    assert [row["split_count"] for row in count_rows] == [
        debug_string.count(f"If (feature {n} ") for n in range(154)
    ]


def test_retraining_one_model_keeps_the_other_and_its_thresholds(
    serving, worn_fleet, trained
):
    store = ModelStore(serving)
    before = store.manifest()
    release = store.current()
    assert store.current() is release
    results = training.train_models(
        with_fast_boosting(worn_fleet), serving, ["failure"], log_run=False
    )

    after = store.manifest()
    assert list(training.group_metrics_by_section(results)) == ["failure"]
    assert serving.load_document(
        "training_output"
    ) == training.group_metrics_by_section(results)
    assert (
        after["runs"]["forecast"]
        == before["runs"]["forecast"]
        != after["runs"]["failure"]
    )
    assert store.current().thresholds == trained[1]["forecast"].thresholds
    assert len(store.current().model("failure").ensemble.treeWeights) == 4
    logged_runs = collect_sorted_rows(
        training.get_run_log_table(serving).read(), "run_name"
    )
    assert [row["run_name"] for row in logged_runs] == [
        "failure_model",
        "forecast_model",
    ]
    assert (
        dict(logged_runs[1]["metrics"])["rmse"]
        == trained[1]["forecast"].metrics["rmse"]
    )


def test_failed_run_keeps_current_models_and_releases_lock(
    serving, worn_fleet, monkeypatch
):
    def fail(*_):
        raise OSError("storage went away")

    monkeypatch.setattr(training, "learn_thresholds", fail)
    before = ModelStore(serving).manifest()
    with pytest.raises(OSError, match="went away"):
        training.train_models(with_fast_boosting(worn_fleet), serving)
    with ModelStore(serving).training_claim():
        assert ModelStore(serving).manifest() == before


def test_rejects_concurrent_or_invalid_training_runs(spark, serving, worn_fleet):
    with ModelStore(serving).training_claim(), pytest.raises(LockHeldError):
        training.train_models(worn_fleet, serving)
    with pytest.raises(ValueError, match="Choose the models"):
        training.train_models(worn_fleet, serving, ["weather"])
    with pytest.raises(ValueError, match="train both models together"):
        training.train_models(
            with_settings(worn_fleet, features=FeatureSpec(lags=(2,))),
            serving,
            ["failure"],
        )
    with pytest.raises(ValueError, match="at least two engines"):
        training.prepare_readings(
            make_df(spark, "readings", make_fleet_readings({1: 40, 2: 10}))
        )
