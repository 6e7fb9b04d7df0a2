"""Check the large-fleet training path for challenger models against MLlib's estimators."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.builders import make_fleet_readings, make_df
from tests.test_histogram_boosting import examples
from wearline.config import BoostingSettings, FeatureSpec, TrainingSettings
from wearline.frames import extend
from wearline.jobs import training
from wearline.models.ensembles import SplitCandidates
from wearline.models.matrices import Matrices


@pytest.mark.parametrize("lags", [(1, 10), (2,)])
def test_matrices_built_on_executors_match_training_data_exactly(
    spark, lags, monkeypatch
):
    def to_record_batches(chunks):
        for chunk in chunks:
            yield pa.record_batch({"example": np.vstack(chunk).T.tolist()})

    monkeypatch.setattr(training, "_MOST_ROWS", 100)
    settings = TrainingSettings(
        FeatureSpec(("s2", "s3"), lags, rolling_windows=(1, 5, 10))
    )
    raw_df = make_df(
        spark, "readings", make_fleet_readings({1: 150, 2: 140, 3: 11, 4: 80})
    )
    data = training.prepare_readings(raw_df, settings)
    derived_df = data.matrices("double(rul)", "failure + 1D").map(
        to_record_batches, "example array<double>"
    )
    expected = [
        [*row.features, row.rul, row.failure + 1] for row in data.train.collect()
    ]
    assert [row.example for row in derived_df.collect()] == expected


def test_split_thresholds_match_mllib_without_materializing_all_vectors(spark):
    df = extend(
        examples(spark, 30_000), label="double(failure)", weight="1D + 2 * failure"
    )
    expected = SplitCandidates(df, BoostingSettings(), 32).thresholds
    first_vector_only = expr(
        "if(id = 0, features, raise_error('Every vector was made'))"
    )
    guarded_df = df.withColumn("features", first_vector_only)
    actual = SplitCandidates(
        guarded_df, BoostingSettings(), 32, Matrices.of(df)
    ).thresholds
    assert [thresholds.tolist() for thresholds in actual] == [
        thresholds.tolist() for thresholds in expected
    ]
