"""DuckDB reference queries for `anomalies`."""

from wearline.plans.shared_sql import VALID_FORECASTS, volatility_sql


def _residual_scores(partition_by: str) -> str:
    return f"""(SELECT *, abs(residual) / if(spread >= 1e-9, spread, 1) AS score FROM (
        SELECT model_id, engine_id, cycle, row_number() OVER w AS row_no,
            actual_rul - predicted_rul AS residual,
            stddev_samp(actual_rul - predicted_rul) OVER (w ROWS 9 PRECEDING) AS spread
        FROM {VALID_FORECASTS} WINDOW w AS (PARTITION BY {partition_by} ORDER BY engine_id, cycle)))"""


SCORES_PER_ENGINE = f"""
SELECT model_id, engine_id, cycle, residual, score FROM {_residual_scores("model_id, engine_id")}"""

SCORES_ACROSS_ENGINES = f"""
SELECT model_id, engine_id, cycle, row_no, residual, score FROM {_residual_scores("model_id")}"""

THRESHOLDS = f"""
SELECT model_id, count(*) AS score_count, quantile_cont(score, 0.9) AS warning,
    quantile_cont(score, 0.98) AS critical, avg(score) AS mean, stddev_pop(score) AS std
FROM ({SCORES_ACROSS_ENGINES}) GROUP BY model_id"""

ANOMALY_LEVEL_COUNTS = f"""
SELECT model_id, engine_id, count(*) FILTER (score + 1e-9 < warning) AS low_count,
    count(*) FILTER (score + 1e-9 >= warning AND score + 1e-9 < critical) AS medium_count,
    count(*) FILTER (score + 1e-9 >= critical) AS high_count, max(score) AS max_score
FROM ({SCORES_ACROSS_ENGINES}) JOIN ({THRESHOLDS}) USING (model_id) GROUP BY ALL"""

WINDOW_VOLATILITY = f"""
SELECT model_id, engine_id, cycle, window_size, greatest(predicted_rul, 0) AS forecast, volatility,
    volatility / std AS anomaly_score
FROM {volatility_sql(VALID_FORECASTS)}"""
