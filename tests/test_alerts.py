from datetime import UTC, datetime

import pytest

from tests.builders import make_df, add_sequential_ids, collect_sorted_rows
from wearline.frames import aggregate
from wearline.functions.alert_rules import ACTIONS
from wearline.functions.numbers import detrended_stddev
from wearline.operators.alerts import classify_scores, get_latest_alerts

SCORES_SCHEMA = (
    "score_id bigint, engine_id bigint, scored_at timestamp, forecast double, "
    "failure_probability double, anomaly_score double"
)


def grade_cases(spark, cases, start=1):
    columns = ("anomaly_score", "failure_probability", "forecast")
    common_fields = {
        "engine_id": 42,
        "scored_at": datetime(2025, 1, 31, 8, 0, 0, 250000, UTC),
    }
    rows = add_sequential_ids(
        [dict(zip(columns, map(float, case))) | common_fields for case in cases],
        "score_id",
        start,
    )
    thresholds = ("2D AS warning_threshold", "3D AS critical_threshold")
    return classify_scores(
        make_df(spark, SCORES_SCHEMA, rows).selectExpr("*", *thresholds)
    )


def test_classifies_scores_at_threshold_boundaries(spark):
    expected = {
        (0.5, 0.2, 90): ("low", "NORMAL"),
        (2.0, 0.2, 90): ("medium", "WARNING"),
        (3.0, 0.3, 80): ("high", "WARNING"),
        (3.0, 0.7, 80): ("high", "WARNING"),
        (3.5, 0.8, 50): ("high", "CRITICAL"),
        (0.5, 0.8, 7.99): ("low", "CRITICAL"),
        (0.5, 0.7, 5): ("low", "WARNING"),
        (0.5, 0.8, 8): ("low", "WARNING"),
        (0.5, 0.6, 14.99): ("low", "WARNING"),
        (0.5, 0.8, 15): ("low", "NORMAL"),
        (0.5, 0.5, 0): ("low", "NORMAL"),
    }
    rows = collect_sorted_rows(grade_cases(spark, expected), "score_id")
    assert [(row["anomaly_level"], row["alert_level"]) for row in rows] == list(
        expected.values()
    )
    assert all(row["recommended_action"] == ACTIONS[row["alert_level"]] for row in rows)


def test_detrended_stddev_ignores_linear_trend(spark):
    series = [
        [42],
        [3, 90],
        [10] * 4,
        [100, 90, 80, 70, 60, 50],
        [100, 50, 95, 45, 90, 40],
    ]
    rows = [
        {"id": series_id, "x": x, "y": float(y)}
        for series_id, values in enumerate(series)
        for x, y in enumerate(values)
    ]
    stddev_df = aggregate(
        make_df(spark, "id int, x int, y double", rows),
        ["id"],
        v=detrended_stddev("y", "x"),
    )
    assert [row["v"] for row in collect_sorted_rows(stddev_df, "id")] == pytest.approx(
        [0, 0, 0, 0, 22.709344], abs=1e-6
    )
