"""DuckDB reference queries for `alerting`."""

from wearline.plans.shared_sql import (
    VALID_FORECASTS,
    GRADED_SCORES,
    VALID_SCORES,
    expand_template,
    graded_scores_sql,
    volatility_sql,
)

_STAGES = "(SELECT unnest(['healthy', 'mid', 'critical']) AS degradation)"

ALERT_DECISIONS = f"""
SELECT score_id, engine_id, anomaly_level, alert_level, recommended_action,
    anomaly_level = 'high' AS is_anomaly, failure_probability > 0.5 AS is_failure
FROM {GRADED_SCORES}"""

CONTINUED_ALERT_LOG = f"""
SELECT * FROM alerts UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM alerts) + row_number() OVER (ORDER BY score_id), engine_id,
    replace(strftime(make_timestamp(epoch_us(scored_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00'),
        '.000000', ''),
    anomaly_score, failure_probability, alert_level, recommended_action
FROM {GRADED_SCORES} WHERE alert_level <> 'NORMAL'"""

RECENT_ALERTS = """
SELECT row_number() OVER (ORDER BY id DESC) AS place, * FROM alerts QUALIFY place <= 100"""

_STATISTICS = (
    "avg($) AS $_mean, min($) AS $_min, max($) AS $_max, stddev_samp($) AS $_std"
)

SCORE_DISTRIBUTION = f"""
SELECT degradation, count(score_id) AS samples,
    {expand_template(_STATISTICS, ["forecast", "failure_probability", "anomaly_score"])},
    {expand_template("count(*) FILTER (lower(alert_level) = '$') AS alert_$",
          ["normal", "warning", "critical"])},
    {expand_template("count(*) FILTER (anomaly_level = '$') AS anomaly_$", ["low", "medium", "high"])}
FROM {_STAGES} LEFT JOIN {GRADED_SCORES} USING (degradation) GROUP BY degradation"""

_CANDIDATE_THRESHOLDS = f"""(SELECT *, 1.5::double * warning AS critical FROM (
    SELECT *, unnest(range(2, 9))::int AS warning
    FROM {_STAGES} LEFT JOIN {VALID_SCORES} USING (degradation)))"""

THRESHOLD_SWEEP = f"""
SELECT warning AS warning_threshold, degradation, critical AS critical_threshold,
    count(score_id) FILTER (alert_level = 'NORMAL') AS normal_count,
    count(score_id) FILTER (alert_level = 'WARNING') AS warning_count,
    count(score_id) FILTER (alert_level = 'CRITICAL') AS critical_count
FROM {graded_scores_sql(_CANDIDATE_THRESHOLDS)} GROUP BY ALL"""

_REPLAYED = f"""(SELECT *, predicted_rul AS forecast, volatility / std + 1e-9 AS anomaly_score
    FROM {volatility_sql(f"(SELECT * FROM {VALID_FORECASTS} WHERE isfinite(failure_probability))")})"""

ALERT_BACKTEST = f"""
SELECT model_id, engine_id, count(*) AS row_count,
    count(*) FILTER (alert_level = 'WARNING') AS warnings,
    count(*) FILTER (alert_level = 'CRITICAL') AS criticals,
    count(*) FILTER (alert_level <> 'NORMAL' AND actual_rul > 30) AS early_alerts,
    min(cycle) FILTER (alert_level = 'CRITICAL') AS first_critical_cycle,
    arg_min(actual_rul, cycle) FILTER (alert_level = 'CRITICAL') AS lead_cycles
FROM {graded_scores_sql(_REPLAYED)} GROUP BY ALL"""
