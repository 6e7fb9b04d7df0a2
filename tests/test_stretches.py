from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.builders import make_fleet_readings, make_df, collect_sorted_rows
from tests.conftest import setting
from wearline.config import FeatureSpec
from wearline.jobs import training
from wearline.operators.cleaning import READING_KEY, clean_series
from wearline.operators.features import feature_table, compute_chunk_features
from wearline.operators.series import SEGMENT_ROWS_SETTING
from wearline.operators.stretches import pack_chunks

SENSOR_BYTES = 14 * 8


def make_fleet_with_gaps(spark):
    rows = [
        row | {"cycle": row["cycle"] ** 2}
        for row in make_fleet_readings({1: 75, 2: 31, 3: 11, 4: 2})
    ]
    return make_df(spark, "readings", rows + rows[:20])


@pytest.fixture
def checkpoint_sizes(monkeypatch):
    """Record the size in bytes of each training checkpoint, forcing the large-fleet code path."""
    sizes = []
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
        sizes.append(
            sum(
                file.stat().st_size
                for file in Path(urlparse(checkpoint_uri).path).iterdir()
            )
        )
        return checkpointed_df

    monkeypatch.setattr(training, "_MOST_ROWS", 50)
    monkeypatch.setattr(training, "checkpointed", checkpoint_spy)
    return sizes


@pytest.mark.parametrize(("length", "lags"), [(1, (1, 10)), (4, (2,)), (64, (1, 10))])
def test_chunk_features_match_feature_table(spark, short_segments, length, lags):
    spec = FeatureSpec(sensors=("s2", "s3"), lags=lags)
    clean_df, layout = clean_series(make_fleet_with_gaps(spark), spec.sensors)
    engines_df = spark.range(1, 5).toDF("engine_id")
    chunks = pack_chunks(
        clean_df, layout, engines_df, spec.sensors, length, spec.warm_up, spec.look_back
    )
    expected = collect_sorted_rows(feature_table(clean_df, layout, spec), *READING_KEY)
    assert (
        collect_sorted_rows(compute_chunk_features(chunks, spec), *READING_KEY)
        == expected
    )


def test_large_fleet_checkpoint_size_is_close_to_raw_sensor_size(
    spark, checkpoint_sizes
):
    rows = make_fleet_readings(dict.fromkeys(range(1, 6), 400))
    data = training.prepare_readings(make_df(spark, "readings", rows))
    assert (data.train.count(), data.val.count()) == (4 * 390, 390)
    assert sum(checkpoint_sizes) < 2 * SENSOR_BYTES * len(rows)


@pytest.mark.parametrize("copies", [0, 70])
def test_mix_of_segmented_and_unsegmented_engines_matches_feature_table(spark, copies):
    spec = FeatureSpec(sensors=("s2", "s3"))
    rows = make_fleet_readings({1: 75, 2: 25, 3: 10, 4: 60, 5: 20})
    with setting(spark, SEGMENT_ROWS_SETTING, "30"):
        raw_df = make_df(spark, "readings", rows + copies * rows[:1])
        clean_df, layout = clean_series(raw_df, spec.sensors)
    assert layout.cuts and layout.crowded == bool(copies)
    engines_df = spark.range(1, 4).toDF("engine_id")
    chunks = pack_chunks(
        clean_df, layout, engines_df, spec.sensors, 8, spec.warm_up, spec.look_back
    )
    expected = collect_sorted_rows(
        feature_table(clean_df, layout, spec).filter("engine_id < 4"), *READING_KEY
    )
    assert (
        collect_sorted_rows(compute_chunk_features(chunks, spec), *READING_KEY)
        == expected
    )


def test_row_and_label_counts_prune_sensor_history(worn_fleet):
    counts_df = worn_fleet.train.selectExpr("count(*)", "sum(failure)")
    assert "measured" not in counts_df._jdf.queryExecution().optimizedPlan().toString()
    assert tuple(counts_df.first()) == (worn_fleet.training_rows, 8 * 31)
