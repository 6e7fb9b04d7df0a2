"""Check approximate queries and blend weights against brute-force results."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.builders import collect_sorted_rows
from tests.comparing import run_duckdb_sql
from wearline.operators.evaluation import (
    compute_auc,
    estimate_roc_auc,
    probability_layout,
)
from wearline.plans import (
    anomalies,
    anomalies_sql,
    evaluation,
    evaluation_sql,
    monitoring,
)
from wearline.plans.shared_sql import TIMED_REQUESTS


@pytest.fixture(params=["odd_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, quantile):
    sorted_values, count = sorted(values), len(values)
    min_rank = max(1, math.floor((quantile - 0.001) * count))
    max_rank = min(count, math.ceil((quantile + 0.001) * count) + 1)
    assert (
        sorted_values[min_rank - 1] - 1e-9
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-9
    )


def test_approx_anomaly_thresholds_are_within_tolerance(spark, data_dir):
    scores = defaultdict(list)
    for row in run_duckdb_sql(anomalies_sql.SCORES_PER_ENGINE, data_dir).to_pylist():
        scores[row["model_id"]].append(row["score"])
    estimates = collect_sorted_rows(
        anomalies.anomaly_thresholds_approx(spark, data_dir), "model_id"
    )
    assert [row["model_id"] for row in estimates] == sorted(scores)
    for row in estimates:
        model_scores = scores[row["model_id"]]
        assert (row["score_count"], row["mean"], row["std"]) == pytest.approx(
            (len(model_scores), np.mean(model_scores), np.std(model_scores))
        )
        assert_near_rank(row["warning"], model_scores, 0.9)
        assert_near_rank(row["critical"], model_scores, 0.98)


def test_approx_latency_p95_is_within_tolerance(spark, data_dir):
    latencies = defaultdict(list)
    query = f"""SELECT epoch_ms(requested_at) // 3600000 AS hour, method, endpoint, latency_seconds
        FROM {TIMED_REQUESTS}"""
    for *group_key, latency in map(
        dict.values, run_duckdb_sql(query, data_dir).to_pylist()
    ):
        latencies[tuple(group_key)].append(latency)
    estimates = collect_sorted_rows(monitoring.latency_p95_approx(spark, data_dir))
    assert len(estimates) == len(latencies)
    for row in estimates:
        group_latencies = latencies[
            row["window_start"].timestamp() / 3600, row["method"], row["endpoint"]
        ]
        assert row["timed_requests"] == len(group_latencies)
        assert_near_rank(row["p95_seconds"], group_latencies, 0.95)


def test_approx_roc_auc_is_within_tolerance(spark, data_dir):
    exact = run_duckdb_sql(
        f"{evaluation_sql.ROC_AUC} ORDER BY model_id", data_dir
    ).to_pylist()
    estimates = collect_sorted_rows(
        evaluation.roc_auc_approx(spark, data_dir), "model_id"
    )
    assert estimates == [pytest.approx(row, abs=0.003) for row in exact]


def test_approx_roc_auc_handles_probabilities_clustered_near_zero(spark):
    predictions_df = spark.range(100_000).selectExpr(
        "id % 500 AS actual_rul",
        "pow(10, -8 - 30 * rand(1) - if(id % 500 > 30, 9, 0)) AS failure_probability",
    )
    exact = (
        compute_auc(predictions_df, probability_layout(predictions_df)).first().auc_roc
    )
    assert 0.7 < exact < 0.8
    assert estimate_roc_auc(predictions_df).first().auc_roc == pytest.approx(
        exact, abs=0.003
    )


def compute_optimal_blend_rmse(forecasts, targets):
    """Return the best non-negative blend's RMSE by trying least squares on every model subset."""
    best_rmse = np.sqrt(np.mean(targets**2))
    models = range(forecasts.shape[1])
    for subset in (
        indices for size in models for indices in combinations(models, size + 1)
    ):
        weights = np.linalg.lstsq(forecasts[:, subset], targets)[0]
        if weights.min() >= 0:
            best_rmse = min(
                best_rmse,
                np.sqrt(np.mean((forecasts[:, subset] @ weights - targets) ** 2)),
            )
    return best_rmse


def make_noisy_forecasts(seed, num_rows=60):
    rng = np.random.default_rng(seed)
    targets = rng.integers(0, 126, num_rows).astype(float)
    errors = rng.normal(size=(num_rows, 3)) @ rng.normal(size=(3, 5)) * 8 + rng.normal(
        size=(num_rows, 5)
    )
    forecasts = targets[:, None] + errors
    duplicate = forecasts[:, 0]
    constant = np.full(num_rows, 62.5)
    negated = -forecasts[:, 1]
    return np.column_stack([forecasts, duplicate, constant, negated]), targets


def test_blend_has_lower_rmse_than_every_base_model(spark, medium_data):
    blend = collect_sorted_rows(evaluation.stacked_blend_weights(spark, medium_data))
    assert len(blend) == 12
    assert all(
        row["weight"] >= 0 and row["blend_rmse"] < row["model_rmse"] for row in blend
    )


def test_blend_is_empty_without_common_readings(spark, odd_data):
    assert evaluation.stacked_blend_weights(spark, odd_data).count() == 0
