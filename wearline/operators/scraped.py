"""Rates and percentiles from scraped cumulative counters, which reset on process restart."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wearline.frames import aggregate, extend, project
from wearline.functions.histograms import bucket_quantile
from wearline.functions.numbers import INFINITY, finite
from wearline.functions.times import FIVE_MINUTES, MINUTE, window_start
from wearline.operators.monitoring import LATENCY, P95
from wearline.operators.series import SeriesLayout

DASHBOARD_METRICS = ("anomaly_rate", "failure_rate", "scoring_request_total")

_SERIES_KEYS = ("instance", "metric", "labels")
_BUCKET_SERIES_KEYS = ("instance", "labels", "le")
_TARGET_WINDOW_KEYS = ("instance", "labels", "window_start")


def counter_deltas(
    samples: DataFrame, series_keys: tuple[str, ...], window_seconds: int
) -> DataFrame:
    """Compute the delta (`step`) and `elapsed` seconds between samples, with `window_start`.

    A decrease is treated as a counter reset (`restarted`), so the delta is the full sample value.
    The first sample of a series has no delta and is dropped.
    """
    valid_df = samples.filter(finite("sample_value"))
    points = project(
        valid_df, *series_keys, "sample_value", micros="unix_micros(scraped_at)"
    )
    layout = SeriesLayout.fit(points, series_keys, ["micros"])
    deltas = extend(
        layout.with_context(layout.gathered(points).distinct(), depth=1),
        change=f"sample_value - lag(sample_value) OVER ({layout.window})",
        elapsed=f"(micros - lag(micros) OVER ({layout.window})) / 1000000",
    )
    return project(
        layout.own_rows(deltas).filter("change IS NOT NULL"),
        *series_keys,
        "elapsed",
        window_start=window_start("timestamp_micros(micros)", window_seconds),
        restarted="change < 0",
        step="if(change < 0, sample_value, change)",
    )


def counter_rates(samples: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Compute the increase, reset count and rate of every `_total` counter per time window."""
    counters = samples.filter("le IS NULL AND endswith(metric, '_total')")
    return aggregate(
        counter_deltas(counters, _SERIES_KEYS, window_seconds),
        [*_SERIES_KEYS, "window_start"],
        increase="sum(step)",
        restarts="count_if(restarted)",
        per_second="sum(step) / sum(elapsed)",
    )


def mean_latency(samples: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Compute mean latency from the `_sum` and `_count` increases, for windows that have both."""
    counters = samples.filter(
        f"le IS NULL AND metric IN ('{LATENCY}_sum', '{LATENCY}_count')"
    )
    increases = aggregate(
        counter_deltas(counters, _SERIES_KEYS, window_seconds),
        _TARGET_WINDOW_KEYS,
        requests=f"sum(if(metric = '{LATENCY}_count', step, NULL))",
        total_seconds=f"sum(if(metric = '{LATENCY}_sum', step, NULL))",
    )
    complete_df = increases.filter("requests IS NOT NULL AND total_seconds IS NOT NULL")
    return extend(complete_df, mean_seconds="try_divide(total_seconds, requests)")


def latency_p95(samples: DataFrame, window_seconds: int = FIVE_MINUTES) -> DataFrame:
    """Estimate p95 latency from histogram bucket increases, for windows that have requests."""
    buckets = samples.filter(
        f"metric = '{LATENCY}_bucket' AND le > 0 AND NOT isnan(le)"
    )
    deltas = counter_deltas(buckets, _BUCKET_SERIES_KEYS, window_seconds)
    histograms = aggregate(
        aggregate(deltas, [*_TARGET_WINDOW_KEYS, "le"], reached="sum(step)"),
        _TARGET_WINDOW_KEYS,
        requests=f"max(if(le = {INFINITY}, reached, NULL))",
        histogram="sort_array(collect_list(struct(le AS bound, reached)))",
    )
    non_empty_df = histograms.filter("requests > 0")
    return project(
        non_empty_df,
        *_TARGET_WINDOW_KEYS,
        "requests",
        p95_seconds=bucket_quantile("histogram", P95),
    )


def latest_values(
    samples: DataFrame, metrics: tuple[str, ...] = DASHBOARD_METRICS
) -> DataFrame:
    """Return the latest finite sample for each series of the given metrics."""
    metric_filter = f"le IS NULL AND metric IN ({', '.join(map(repr, metrics))})"
    return aggregate(
        samples.filter(f"{metric_filter} AND {finite('sample_value')}"),
        _SERIES_KEYS,
        scraped_at="max(scraped_at)",
        sample_value="max_by(sample_value, scraped_at)",
    )
