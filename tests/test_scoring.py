import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from wearline.config import MODEL_SENSORS, Thresholds
from wearline.models.store import ModelStore
from wearline.operators.cleaning import clean_series, engine_layout
from wearline.plans.windows_sql import LATEST_WINDOWS, WINDOW_VERDICTS
from wearline.sources.tables import read_table


def reference_feature_vectors(window):
    values = np.array(
        [[reading[sensor] for sensor in MODEL_SENSORS] for reading in window]
    )
    for n in range(10, len(values)):
        last_5 = values[n - 4 : n + 1]
        last_10 = values[n - 9 : n + 1]
        lags = np.column_stack([values[n - lag] for lag in (1, 3, 5, 10)])
        rolling_stats = np.column_stack(
            [
                last_5.mean(0),
                last_5.std(0, ddof=1),
                last_10.mean(0),
                last_10.std(0, ddof=1),
            ]
        )
        trend = np.polyfit(range(10), last_10, 1)[0]
        yield Vectors.dense(
            *values[n],
            *lags.ravel(),
            *rolling_stats.ravel(),
            *(values[n] - values[n - 1]),
            *trend
        )


def reference_score(window, release):
    vectors = list(reference_feature_vectors(window))
    forecasts = np.array(
        [release.model("forecast").ensemble.predict(vector) for vector in vectors]
    )
    steps = np.arange(len(forecasts))
    trend = (
        np.polyval(np.polyfit(steps, forecasts, 1), steps)
        if len(steps) > 1
        else forecasts
    )
    probability = release.model("failure").ensemble.predictProbability(vectors[-1])[1]
    return {
        "forecast": round(max(forecasts[-1], 0), 2),
        "anomaly_score": round(np.std(forecasts - trend) / release.thresholds.std, 4),
        "failure_probability_next_30_cycles": round(probability, 4),
        "warning_threshold": release.thresholds.warning,
    }


def test_missing_thresholds_fall_back_to_defaults(serving):
    (thresholds_path,) = Path(serving.root).glob(
        "models/runs/*/forecast/thresholds.json"
    )
    assert set(json.loads(thresholds_path.read_text())) == {
        "warning",
        "critical",
        "mean",
        "std",
    }
    thresholds_path.unlink()
    thresholds = ModelStore(serving).current().thresholds
    assert (thresholds.warning, thresholds.critical, thresholds.scale) == (2, 3, 1)
    assert Thresholds(std=0.0).scale == 1
