"""Test the jobs' large-fleet code path by forcing a small fleet through it."""

from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor

from tests.builders import make_fleet_readings, make_df, add_sequential_ids, text_line
from wearline.config import TASKS, BoostingSettings
from wearline.jobs import training
from wearline.models import boosting, matrices


@pytest.fixture
def large_fleet(worn_fleet, monkeypatch):
    monkeypatch.setattr(boosting, "_MOST_UNPACKED_ROWS", 0)
    for estimator_cls in (GBTClassifier, GBTRegressor):
        monkeypatch.setattr(
            estimator_cls, "fit", lambda *_: pytest.fail("The examples were not packed")
        )
    fast_settings = BoostingSettings(round_limit=2, max_depth=2)
    return replace(
        worn_fleet, settings=replace(worn_fleet.settings, boosting=fast_settings)
    )


def test_binning_from_readings_matches_binning_from_features(
    large_fleet, warehouse, monkeypatch
):
    train_args = large_fleet.train, large_fleet.val, large_fleet.settings.boosting
    expected = {
        task: boosting.train_boosted_model(task, *train_args).val_errors
        for task in TASKS
    }
    monkeypatch.setattr(
        matrices, "vector_to_array", lambda *_: pytest.fail("Features were sent")
    )
    for task, result in training.train_models(large_fleet, warehouse).items():
        assert result.fit.val_errors == pytest.approx(expected[task], rel=1e-10)


def test_train_from_lines_builds_bins_from_readings(
    spark, large_fleet, warehouse, monkeypatch
):
    monkeypatch.setattr(
        matrices, "vector_to_array", lambda *_: pytest.fail("Features were sent")
    )
    lines = [
        {"file_name": "a", "line": text_line(row)}
        for row in make_fleet_readings({1: 90, 2: 95, 3: 99})
    ]
    lines_df = make_df(spark, "train_lines", add_sequential_ids(lines, "line_id"))
    results = training.train_from_lines(
        lines_df, warehouse, large_fleet.settings, ["forecast"]
    )
    assert results["forecast"].metrics["r2"] > 0.8
