"""Shared SQL fragments for the DuckDB queries in the `*_sql` modules."""

from __future__ import annotations

from wearline.config import MEASUREMENTS, MODEL_SENSORS


def expand_template(template: str, names=MODEL_SENSORS, separator: str = ", ") -> str:
    """Substitute each name for `$` in `template` and join the results with `separator`."""
    return separator.join(template.replace("$", name) for name in names)


VALID_READING_CONDITION = f"engine_id > 0 AND cycle > 0 AND {expand_template('isfinite($)', MEASUREMENTS, ' AND ')}"


def clean_readings_sql(table: str) -> str:
    return f"""(SELECT * FROM {table} WHERE {VALID_READING_CONDITION}
        QUALIFY row_number() OVER (PARTITION BY engine_id, cycle ORDER BY reading_id DESC) = 1)"""


def numbered_readings_sql(table: str) -> str:
    """Return SQL for clean readings with per-engine row number `n`, count `readings` and `life`."""
    return f"""(SELECT *, row_number() OVER (PARTITION BY engine_id ORDER BY cycle) AS n,
        count(*) OVER (PARTITION BY engine_id) AS readings,
        max(cycle) OVER (PARTITION BY engine_id) AS life FROM {clean_readings_sql(table)})"""


def feature_windows_sql(partition_key: str) -> str:
    """Return the WINDOW clause required by `FEATURE_ARRAYS`, ordered by row number `n`."""
    window_spec = f"PARTITION BY {partition_key} ORDER BY n"
    return f"WINDOW w AS ({window_spec}), w5 AS (w ROWS 4 PRECEDING), w10 AS (w ROWS 9 PRECEDING)"


FEATURE_ARRAYS = f"""[{expand_template("$")}] AS sensor_values,
    [{expand_template("lag($, 1) OVER w")}] AS lag_1, [{expand_template("lag($, 3) OVER w")}] AS lag_3,
    [{expand_template("lag($, 5) OVER w")}] AS lag_5, [{expand_template("lag($, 10) OVER w")}] AS lag_10,
    [{expand_template("avg($) OVER w5")}] AS rmean_5, [{expand_template("stddev_samp($) OVER w5")}] AS rstd_5,
    [{expand_template("avg($) OVER w10")}] AS rmean_10, [{expand_template("stddev_samp($) OVER w10")}] AS rstd_10,
    [{expand_template("$ - lag($) OVER w")}] AS delta, [{expand_template("regr_slope($, n) OVER w10")}] AS trend"""

PARSED_LINES = r"""(SELECT *, len(f) AS field_count, CASE
        WHEN len(f) = 0 THEN 'blank'
        WHEN len(f) <> 26 THEN 'field_count'
        WHEN len([k FOR k IN f[1:2]
                  IF regexp_full_match(k, '[0-9]+') AND try_cast(k AS bigint) > 0]) < 2
            THEN 'bad_key'
        WHEN len([v FOR v IN f[3:26]
                  IF regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(v AS double))]) < 24
            THEN 'bad_number' END AS reason
    FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\v\f\r]+') AS f FROM train_lines))"""

LINE_VALUES = ", ".join(
    ["try_cast(f[1] AS bigint) AS engine_id", "try_cast(f[2] AS bigint) AS cycle"]
    + [
        f"try_cast(f[{position}] AS double) AS {name}"
        for position, name in enumerate(MEASUREMENTS, start=3)
    ]
)

MODEL_THRESHOLDS = """if(isfinite(thresholds.warning), thresholds.warning, 2) AS warning,
    if(isfinite(thresholds.critical), thresholds.critical, 3) AS critical,
    if(isfinite(thresholds.std) AND thresholds.std <> 0, thresholds.std, 1) AS std"""

VALID_SCORES = """(SELECT DISTINCT * FROM score_log
    WHERE isfinite(forecast) AND isfinite(anomaly_score) AND isfinite(failure_probability))"""


def graded_scores_sql(scores: str) -> str:
    """Return SQL that adds the anomaly level, alert level and recommended action to `scores`.

    The input must have `warning` and `critical` threshold columns.
    """
    return f"""(SELECT *,
        CASE WHEN anomaly_score >= critical THEN 'high'
             WHEN anomaly_score >= warning THEN 'medium' ELSE 'low' END AS anomaly_level,
        CASE WHEN failure_probability > 0.7 AND (forecast < 8 OR anomaly_level = 'high')
             THEN 'CRITICAL'
             WHEN (forecast < 15 AND failure_probability > 0.5) OR anomaly_level <> 'low'
             THEN 'WARNING' ELSE 'NORMAL' END AS alert_level,
        CASE alert_level
             WHEN 'CRITICAL' THEN 'Schedule emergency maintenance within 24 hours.'
             WHEN 'WARNING' THEN 'Plan maintenance within next 7 days. Monitor closely.'
             ELSE 'Continue standard monitoring schedule.' END AS recommended_action
        FROM {scores})"""


GRADED_SCORES = graded_scores_sql(
    f"(SELECT *, {MODEL_THRESHOLDS} FROM {VALID_SCORES} LEFT JOIN model_registry USING (model_id))"
)

VALID_FORECASTS = (
    "(SELECT DISTINCT * FROM holdout_predictions WHERE isfinite(predicted_rul))"
)


def volatility_sql(forecasts: str) -> str:
    """Return SQL that adds model thresholds, `window_size` and `volatility` to each forecast."""
    return f"""(SELECT *, {MODEL_THRESHOLDS}, len(recent) AS window_size,
        if(len(recent) < 3, 0,
           sqrt(list_avg([(p.y - intercept - slope * p.x) ^ 2 FOR p IN recent]))) AS volatility
        FROM (SELECT *, list({{x: n, y: predicted_rul}}) OVER w AS recent,
                  regr_slope(predicted_rul, n) OVER w AS slope,
                  regr_intercept(predicted_rul, n) OVER w AS intercept
              FROM (SELECT *,
                        row_number() OVER (PARTITION BY model_id, engine_id ORDER BY cycle) AS n
                    FROM {forecasts})
              WINDOW w AS (PARTITION BY model_id, engine_id ORDER BY n ROWS 19 PRECEDING))
        LEFT JOIN model_registry USING (model_id))"""


DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM request_log)"
TIMED_REQUESTS = "(SELECT DISTINCT * FROM request_log WHERE isfinite(latency_seconds))"

BUCKET_BOUND_LABELS = """['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75',
    '1.0', '2.5', '5.0', '7.5', '10.0', '+Inf']"""


def time_bucket_sql(timestamp_col: str, seconds: int) -> str:
    return (
        f"to_timestamp(epoch_us({timestamp_col}) // {seconds * 1_000_000} * {seconds})"
    )


def interpolated_p95_sql(buckets: str, group_cols: str) -> str:
    """Return SQL for `n` and the interpolated `p95_seconds` per group of histogram buckets.

    Each bucket needs an upper `bound`, a cumulative count `reached` and the total count `n`.
    """
    return f"""(SELECT {group_cols}, n,
            if(isinf(bound), lower,
               lower + (bound - lower) * (0.95 * n - below) / (reached - below)) AS p95_seconds
        FROM (SELECT *, lag(bound, 1, 0) OVER w AS lower, lag(reached, 1, 0) OVER w AS below
              FROM {buckets} WINDOW w AS (PARTITION BY {group_cols} ORDER BY bound))
        WHERE n > 0 AND reached >= 0.95 * n
        QUALIFY row_number() OVER (PARTITION BY {group_cols} ORDER BY bound) = 1)"""


def histogram_p95_sql(requests: str) -> str:
    """Return SQL for the histogram-based p95 latency of timed requests with a `window_start`."""
    group_cols = "window_start, method, endpoint"
    buckets = f"""(SELECT {group_cols}, bound, count(*) AS n,
            count(*) FILTER (latency_seconds <= bound) AS reached
        FROM (SELECT *, unnest({BUCKET_BOUND_LABELS})::double AS bound FROM {requests}) GROUP BY ALL)"""
    return f"""(SELECT {group_cols}, n AS timed_requests, p95_seconds
        FROM {interpolated_p95_sql(buckets, group_cols)})"""
