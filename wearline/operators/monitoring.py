"""Counters, rates and latency percentiles from the request, score and alert logs.

The `*_AGGREGATES` expressions are plain counts and sums, so they are additive across micro-batches.
The streaming jobs share them with the batch reports in this module.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearline.frames import aggregate, extend, project
from wearline.functions import histograms
from wearline.functions.alert_rules import ALERT_LEVELS, failure_expected
from wearline.functions.histograms import LATENCY_BOUNDS
from wearline.functions.numbers import double, finite, safe_divide
from wearline.functions.times import FIVE_MINUTES, HOUR, MINUTE, parse_iso, window_start
from wearline.operators.percentiles import exact_percentiles
from wearline.operators.series import SeriesLayout

ROUTE = ("method", "endpoint")
LATENCY = "api_request_latency_seconds"
P95 = 0.95
HAS_LATENCY = finite("latency_seconds")

REQUEST_AGGREGATES = {
    "requests": "count(*)",
    "timed_requests": f"count_if({HAS_LATENCY})",
    "total_seconds": f"sum(if({HAS_LATENCY}, latency_seconds, 0D))",
}
SCORE_AGGREGATES = {
    "scored_total": "count(*)",
    "anomaly_total": "count_if(is_anomaly)",
    "failure_total": "count_if(is_failure)",
}
SCORE_RATES = {
    "anomaly_rate": safe_divide("anomaly_total", "scored_total"),
    "failure_rate": safe_divide("failure_total", "scored_total"),
}


def deduplicate_requests(request_log: DataFrame, *columns: str) -> DataFrame:
    """Select `log_id` and the given `columns` (SQL expressions), and drop duplicate rows."""
    return request_log.selectExpr("log_id", *columns).distinct()


def _latencies(request_log: DataFrame, window_seconds: int) -> DataFrame:
    """Return requests with a finite latency and their `window_start`, including duplicates."""
    columns = ["log_id", *ROUTE, "latency_seconds"]
    start = window_start("requested_at", window_seconds)
    return project(request_log.filter(HAS_LATENCY), *columns, window_start=start)


def with_bucket_p95(
    counts_df: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Add `timed_requests` and `p95_seconds` to rows that have the `bucket_counts` columns."""
    return extend(
        extend(counts_df, _histogram=histograms.buckets(bounds)),
        timed_requests=f"bucket_{len(bounds)}",
        p95_seconds=histograms.bucket_quantile("_histogram", P95),
    ).drop("_histogram")


def request_rates(request_log: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Compute request counts and requests per second by time window, route and status."""
    start = f"{window_start('requested_at', window_seconds)} AS window_start"
    return aggregate(
        deduplicate_requests(request_log, start, *ROUTE, "status"),
        ["window_start", *ROUTE, "status"],
        requests="count(*)",
        per_second=f"count(*) / {window_seconds}",
    )


def mean_latency(request_log: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Compute mean latency by time window and route."""
    return aggregate(
        _latencies(request_log, window_seconds).distinct(),
        ["window_start", *ROUTE],
        timed_requests="count(*)",
        mean_seconds="avg(latency_seconds)",
    )


def latency_histogram(
    request_log: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Return one row per route and bucket bound `le`, with the route's latency count and sum."""
    counts_df = aggregate(
        deduplicate_requests(
            request_log.filter(HAS_LATENCY), *ROUTE, "latency_seconds"
        ),
        ROUTE,
        latency_count="count(*)",
        latency_sum="sum(latency_seconds)",
        **histograms.bucket_counts("latency_seconds", bounds),
    )
    return counts_df.selectExpr(
        "*", f"inline({histograms.buckets(bounds)})"
    ).selectExpr(
        *ROUTE, "label AS le", "reached AS bucket_count", "latency_count", "latency_sum"
    )


def latency_p95(
    request_log: DataFrame,
    window_seconds: int = FIVE_MINUTES,
    bounds: Sequence[float] = LATENCY_BOUNDS,
) -> DataFrame:
    """Compute both histogram-estimated and exact p95 latency by time window and route."""
    latencies = _latencies(request_log, window_seconds)
    layout = SeriesLayout.fit(
        latencies, ["window_start", *ROUTE], ["latency_seconds", "log_id"]
    )
    stats_df = exact_percentiles(
        layout.gathered(latencies).distinct(),
        layout,
        {"exact_p95_seconds": P95},
        **histograms.bucket_counts("latency_seconds", bounds),
    )
    return with_bucket_p95(stats_df, bounds).selectExpr(
        *layout.keys, "timed_requests", "p95_seconds", "exact_p95_seconds"
    )


def estimate_latency_p95(
    request_log: DataFrame, window_seconds: int = HOUR, accuracy: int = 2000
) -> DataFrame:
    """Estimate p95 latency from a mergeable sketch, with a rank error of at most 1 / `accuracy`."""
    return aggregate(
        _latencies(request_log, window_seconds).distinct(),
        ["window_start", *ROUTE],
        timed_requests="count(*)",
        p95_seconds=f"percentile_approx(latency_seconds, {double(P95)}, {accuracy})",
    )


def alerts_per_window(
    alerts: DataFrame, window_seconds: int = FIVE_MINUTES
) -> DataFrame:
    """Count alerts and distinct engines by time window and level, skipping invalid timestamps."""
    start = window_start(parse_iso("created_at"), window_seconds)
    windowed_df = project(alerts, "alert_level", "engine_id", window_start=start)
    return aggregate(
        windowed_df.filter("window_start IS NOT NULL"),
        ["window_start", "alert_level"],
        alert_count="count(*)",
        engines="count(DISTINCT engine_id)",
    )


def running_rates(scores_df: DataFrame, guide: DataFrame) -> DataFrame:
    """Compute cumulative anomaly and failure rates up to and including each score.

    `guide` is the raw score log used to fit the layout; see `SeriesLayout.fit`.
    """
    micros = "unix_micros(scored_at)"
    layout = SeriesLayout.fit(
        extend(guide, _micros=micros), [], ["_micros", "score_id"]
    )
    flags = project(
        scores_df, "score_id", "scored_at", "is_anomaly", "is_failure", _micros=micros
    )
    totals = layout.with_running_sums(
        flags,
        scored_total="1",
        anomaly_total="int(is_anomaly)",
        failure_total="int(is_failure)",
    )
    return project(totals, "score_id", "scored_at", "scored_total", **SCORE_RATES)


def running_service_totals(score_log: DataFrame) -> DataFrame:
    """Add cumulative alert counters and anomaly and failure rates to each row of a `ScoreLog`.

    Scores with the same timestamp are ordered by source name and then by `source_id`.
    """
    is_request = "int(source = 'score_requests')"
    scores_df = extend(score_log, _micros="unix_micros(scored_at)", _posted=is_request)
    counters = {
        "scored_total": "1",
        "warning_total": "int(alert_level = 'WARNING')",
        "critical_total": "int(alert_level = 'CRITICAL')",
    }
    totals = SeriesLayout.fit(
        scores_df, [], ["_micros", "_posted", "source_id"]
    ).with_running_sums(
        scores_df,
        **counters,
        anomaly_total="int(anomaly_level = 'high')",
        failure_total=f"int({failure_expected('failure_probability')})",
    )
    return project(totals, *score_log.columns, *counters, **SCORE_RATES)


def service_metrics(request_log: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Return all counters and gauges in long format. Unused labels are empty strings."""

    def metric_struct(name: str, value: str, **labels: str) -> str:
        defaults = dict.fromkeys((*ROUTE, "status", "alert_level"), "''")
        fields = ", ".join(
            f"{sql} AS {label}" for label, sql in (defaults | labels).items()
        )
        return f"struct('{name}' AS metric, {fields}, double({value}) AS value)"

    def unpivot_metrics(df: DataFrame, *metrics: str) -> DataFrame:
        return df.selectExpr(f"inline(array({', '.join(metrics)}))").filter(
            "value IS NOT NULL"
        )

    route = {label: label for label in ROUTE}
    requests_df = deduplicate_requests(request_log, *ROUTE, "status", "latency_seconds")
    request_metrics = unpivot_metrics(
        aggregate(requests_df, [*ROUTE, "status"], **REQUEST_AGGREGATES),
        metric_struct("api_request_total", "requests", **route, status="status"),
        metric_struct(f"{LATENCY}_count", "nullif(timed_requests, 0)", **route),
        metric_struct(
            f"{LATENCY}_sum", "if(timed_requests > 0, total_seconds, NULL)", **route
        ),
    )
    level_counts = {
        level: f"nullif(count_if(alert_level = '{level}'), 0)" for level in ALERT_LEVELS
    }
    score_metrics = unpivot_metrics(
        aggregate(scores_df, [], **SCORE_AGGREGATES, **level_counts),
        metric_struct("scoring_request_total", "scored_total"),
        *(metric_struct(name, rate) for name, rate in SCORE_RATES.items()),
        *(
            metric_struct("alert_total", level, alert_level=f"'{level}'")
            for level in ALERT_LEVELS
        ),
    )
    group_keys = [name for name in request_metrics.columns if name != "value"]
    return aggregate(request_metrics, group_keys, value="sum(value)").unionByName(
        score_metrics
    )
