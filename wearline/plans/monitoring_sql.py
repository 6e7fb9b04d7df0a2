"""DuckDB SQL equivalents of the queries in `monitoring`."""

from wearline.plans.shared_sql import (
    BUCKET_BOUND_LABELS,
    DISTINCT_REQUESTS,
    GRADED_SCORES,
    TIMED_REQUESTS,
    time_bucket_sql,
    histogram_p95_sql,
    interpolated_p95_sql,
)

SERVICE_METRICS = f"""
WITH scores AS {GRADED_SCORES}, timed AS {TIMED_REQUESTS}
SELECT 'api_request_total' AS metric, method, endpoint, status, '' AS alert_level,
    count(*)::double AS value FROM {DISTINCT_REQUESTS} GROUP BY method, endpoint, status
UNION ALL SELECT 'api_request_latency_seconds_count', method, endpoint, '', '', count(*)
    FROM timed GROUP BY method, endpoint
UNION ALL SELECT 'api_request_latency_seconds_sum', method, endpoint, '', '', sum(latency_seconds)
    FROM timed GROUP BY method, endpoint
UNION ALL SELECT 'alert_total', '', '', '', alert_level, count(*) FROM scores GROUP BY alert_level
UNION ALL SELECT 'scoring_request_total', '', '', '', '', count(*) FROM scores
UNION ALL SELECT 'anomaly_rate', '', '', '', '', coalesce(avg((anomaly_level = 'high')::int), 0)
    FROM scores
UNION ALL SELECT 'failure_rate', '', '', '', '', coalesce(avg((failure_probability > 0.5)::int), 0)
    FROM scores"""

LATENCY_HISTOGRAM = f"""
SELECT method, endpoint, le, count(*) FILTER (latency_seconds <= le::double) AS bucket_count,
    count(*) AS latency_count, sum(latency_seconds) AS latency_sum
FROM (SELECT *, unnest({BUCKET_BOUND_LABELS}) AS le FROM {TIMED_REQUESTS}) GROUP BY ALL"""

REQUEST_RATES = f"""
SELECT {time_bucket_sql("requested_at", 60)} AS window_start, method, endpoint, status,
    count(*) AS requests, count(*) / 60 AS per_second
FROM {DISTINCT_REQUESTS} GROUP BY ALL"""

MEAN_LATENCY = f"""
SELECT {time_bucket_sql("requested_at", 60)} AS window_start, method, endpoint,
    count(*) AS timed_requests, avg(latency_seconds) AS mean_seconds
FROM {TIMED_REQUESTS} GROUP BY ALL"""

LATENCY_P95 = f"""
WITH calls AS (SELECT *, {time_bucket_sql("requested_at", 300)} AS window_start FROM {TIMED_REQUESTS})
SELECT * FROM {histogram_p95_sql("calls")} JOIN (
    SELECT window_start, method, endpoint, quantile_cont(latency_seconds, 0.95) AS exact_p95_seconds
    FROM calls GROUP BY ALL
) USING (window_start, method, endpoint)"""

_ISO_TIME = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
)

ALERTS_BY_LEVEL = f"""
SELECT {time_bucket_sql("created", 300)} AS window_start, alert_level, count(*) AS alert_count,
    count(DISTINCT engine_id) AS engines
FROM (SELECT *, try_cast(created_at AS timestamptz) AS created FROM alerts
      WHERE regexp_full_match(created_at, '{_ISO_TIME}'))
WHERE created IS NOT NULL GROUP BY ALL"""

RUNNING_RATES = f"""
SELECT score_id, scored_at, count(*) OVER w AS scored_total,
    avg((anomaly_level = 'high')::int) OVER w AS anomaly_rate,
    avg((failure_probability > 0.5)::int) OVER w AS failure_rate
FROM {GRADED_SCORES} WINDOW w AS (ORDER BY scored_at, score_id)"""

_COUNTER_DELTAS = """(SELECT *, if(change < 0, sample_value, change) AS step FROM (
        SELECT *, sample_value - lag(sample_value) OVER w AS change,
            (epoch_us(scraped_at) - epoch_us(lag(scraped_at) OVER w)) / 1e6 AS elapsed
        FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(sample_value))
        WINDOW w AS (PARTITION BY instance, metric, labels, le ORDER BY scraped_at))
    WHERE change IS NOT NULL)"""

SCRAPED_COUNTER_RATES = f"""
SELECT instance, metric, labels, {time_bucket_sql("scraped_at", 60)} AS window_start, sum(step) AS increase,
    count(*) FILTER (change < 0) AS restarts, sum(step) / sum(elapsed) AS per_second
FROM {_COUNTER_DELTAS} WHERE le IS NULL AND suffix(metric, '_total') GROUP BY ALL"""

SCRAPED_MEAN_LATENCY = f"""
SELECT *, total_seconds / nullif(requests, 0) AS mean_seconds FROM (
    SELECT instance, labels, {time_bucket_sql("scraped_at", 60)} AS window_start,
        sum(step) FILTER (metric = 'api_request_latency_seconds_count') AS requests,
        sum(step) FILTER (metric = 'api_request_latency_seconds_sum') AS total_seconds
    FROM {_COUNTER_DELTAS} WHERE le IS NULL GROUP BY ALL)
WHERE requests IS NOT NULL AND total_seconds IS NOT NULL"""

_SCRAPED_BUCKETS = f"""(SELECT *,
        max(reached) FILTER (isinf(bound)) OVER (PARTITION BY instance, labels, window_start) AS n
    FROM (SELECT instance, labels, {time_bucket_sql("scraped_at", 300)} AS window_start, le AS bound,
              sum(step) AS reached
          FROM {_COUNTER_DELTAS}
          WHERE metric = 'api_request_latency_seconds_bucket' AND le > 0 AND NOT isnan(le)
          GROUP BY ALL))"""

SCRAPED_LATENCY_P95 = f"""
SELECT instance, labels, window_start, n AS requests, p95_seconds
FROM {interpolated_p95_sql(_SCRAPED_BUCKETS, "instance, labels, window_start")}"""

SCRAPED_LATEST_VALUES = """
SELECT instance, metric, labels, scraped_at, sample_value FROM metric_samples
WHERE le IS NULL AND isfinite(sample_value)
    AND metric IN ('anomaly_rate', 'failure_rate', 'scoring_request_total')
QUALIFY row_number() OVER (PARTITION BY instance, metric, labels ORDER BY scraped_at DESC) = 1"""
