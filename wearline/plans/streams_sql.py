"""DuckDB SQL equivalents of the final tables produced by `streams`."""

from wearline.plans.shared_sql import (
    DISTINCT_REQUESTS,
    FEATURE_ARRAYS,
    GRADED_SCORES,
    TIMED_REQUESTS,
    VALID_READING_CONDITION,
    time_bucket_sql,
    histogram_p95_sql,
    clean_readings_sql,
    feature_windows_sql,
    numbered_readings_sql,
)

LIVE_READINGS = f"""
SELECT engine_id, cycle, * EXCLUDE (engine_id, cycle) FROM {clean_readings_sql("field_readings")}"""

LATE_READINGS = f"""
WITH arrivals AS (SELECT DISTINCT reading_id, engine_id, cycle FROM field_readings WHERE {VALID_READING_CONDITION})
SELECT late.reading_id, late.engine_id, late.cycle,
    max(earlier.cycle) - late.cycle AS cycles_behind,
    count(DISTINCT earlier.cycle) >= 30 AS missed_window
FROM arrivals late JOIN arrivals earlier ON earlier.engine_id = late.engine_id
    AND earlier.reading_id < late.reading_id AND earlier.cycle > late.cycle
GROUP BY late.reading_id, late.engine_id, late.cycle"""

CURRENT_FEATURES = f"""
SELECT engine_id, cycle, least(n, 30) AS window_size, 1::double AS cycle_norm, {FEATURE_ARRAYS}
FROM {numbered_readings_sql("field_readings")} {feature_windows_sql("engine_id")} QUALIFY n > 10 AND n = readings"""

SCORE_ALERTS = f"""
SELECT score_id, engine_id, scored_at, anomaly_score, failure_probability, alert_level,
    recommended_action
FROM {GRADED_SCORES} WHERE alert_level <> 'NORMAL'"""

ENGINE_STATUS = f"""
SELECT engine_id, score_id, scored_at, forecast, anomaly_score, failure_probability, anomaly_level,
    alert_level
FROM {GRADED_SCORES}
QUALIFY row_number() OVER (PARTITION BY engine_id ORDER BY scored_at DESC, score_id DESC) = 1"""

REQUEST_RATES = f"""
SELECT {time_bucket_sql("requested_at", 60)} AS window_start, method, endpoint, status, count(*) AS requests,
    count(*) / 60 AS per_second,
    avg(latency_seconds) FILTER (isfinite(latency_seconds)) AS mean_seconds
FROM {DISTINCT_REQUESTS} GROUP BY ALL"""

ALERT_COUNTS = f"""
SELECT {time_bucket_sql("scored_at", 300)} AS window_start, alert_level, count(*) AS score_count
FROM {GRADED_SCORES} GROUP BY ALL"""

SLIDING_LATENCY_P95 = f"""
WITH calls AS (
    SELECT *, {time_bucket_sql("requested_at", 60)} - to_minutes(unnest(range(5))) AS window_start
    FROM {TIMED_REQUESTS}
)
SELECT * FROM {histogram_p95_sql("calls")}"""

RUNNING_TOTALS = f"""
SELECT count(*) AS scored_total, count(*) FILTER (anomaly_level = 'high') AS anomaly_total,
    count(*) FILTER (failure_probability > 0.5) AS failure_total,
    anomaly_total / greatest(scored_total, 1) AS anomaly_rate,
    failure_total / greatest(scored_total, 1) AS failure_rate
FROM {GRADED_SCORES}"""
