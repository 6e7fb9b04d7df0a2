"""Tests for the disk usage of shuffle files and checkpoints during training."""

from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.builders import make_fleet_readings, make_df
from tests.conftest import setting
from wearline.jobs import training
from wearline.operators.series import SEGMENT_ROWS_SETTING
from wearline.sources.warehouse import Warehouse

LIVES = {1: 2_500} | dict.fromkeys(range(2, 82), 250)
SENSOR_BYTES = 14 * 8 * sum(LIVES.values())


def get_shuffle_file_sizes(spark):
    sizes = {}
    for local_dir in (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    ):
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


@pytest.fixture(scope="module")
def shuffled(spark):
    """Measure shuffle bytes on disk for a fleet skewed by one long series.

    `most` is the overall peak, `beside` the peak right after a checkpoint, and `left` the amount
    remaining after data preparation.
    """
    existing_files = get_shuffle_file_sizes(spark)
    sizes = []
    plans = []
    original_checkpointed = training.checkpointed
    peaks = []
    original_release = training.release_earlier_shuffles

    def get_shuffle_bytes():
        return sum(
            n
            for file, n in get_shuffle_file_sizes(spark).items()
            if file not in existing_files
        )

    def release_spy(df):
        # Getting the partition count forces all shuffle stages to run.
        df.rdd.getNumPartitions()
        peaks.append(get_shuffle_bytes())
        original_release(df)

    def checkpoint_spy(df):
        # Keep a reference to the plan so garbage collection cannot remove its shuffle files.
        plans.append(df)
        checkpointed_df = original_checkpointed(df)
        sizes.append(get_shuffle_bytes())
        return checkpointed_df

    with pytest.MonkeyPatch.context() as patch, setting(
        spark, SEGMENT_ROWS_SETTING, "1000"
    ):
        patch.setattr(training, "_MOST_ROWS", 10_000)
        patch.setattr(training, "checkpointed", checkpoint_spy)
        patch.setattr(training, "release_earlier_shuffles", release_spy)
        data = training.prepare_readings(
            make_df(spark, "readings", make_fleet_readings(LIVES))
        )
    disk_usage = {
        "most": max(peaks + sizes),
        "beside": max(sizes),
        "left": get_shuffle_bytes(),
    }
    assert data.examples.count() == sum(lifetime - 10 for lifetime in LIVES.values())
    return disk_usage


def test_skewed_engine_does_not_reshuffle_all_readings(shuffled):
    assert SENSOR_BYTES < shuffled["most"] < 3 * SENSOR_BYTES


def test_shuffle_files_are_removed_before_training(shuffled):
    assert shuffled["left"] < SENSOR_BYTES / 100


def test_only_one_shuffle_of_readings_remains_at_checkpoint(shuffled):
    assert SENSOR_BYTES / 2 < shuffled["beside"] < SENSOR_BYTES


@pytest.fixture(scope="module")
def still_stored(spark, tmp_path_factory):
    """Map each checkpointed column to whether its checkpoint exists after `train_for_serving`."""
    checkpoints = {}
    original_checkpointed = training.checkpointed

    def checkpoint_spy(df):
        checkpointed_df = original_checkpointed(df)
        checkpoint_uri = (
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        checkpoints[Path(urlparse(checkpoint_uri).path)] = checkpointed_df
        return checkpointed_df

    raw_df = make_df(spark, "readings", make_fleet_readings({1: 60, 2: 70, 3: 80}))
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("service")))
    single_round = setting(
        spark, training.TRAINING_SETTING, '{"boosting": {"round_limit": 1}}'
    )
    with pytest.MonkeyPatch.context() as patch, single_round:
        patch.setattr(training, "checkpointed", checkpoint_spy)
        training.train_for_serving(raw_df, warehouse, ["forecast"])
    return {
        name: path.exists() for path, df in checkpoints.items() for name in df.columns
    }


def test_training_readings_checkpoint_is_deleted_before_scoring(still_stored):
    assert not still_stored["readings"]


def test_validation_predictions_checkpoint_is_deleted_after_evaluation(still_stored):
    assert not still_stored["predicted_rul"]
