"""Compute service counters, rates and latencies from logs and scraped metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import monitoring, scraped
from wearline.operators.alerts import classify_score_log
from wearline.sources.tables import read_table


def monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all service counters and gauges from the full request and score logs."""
    score_log, registry = (
        read_table(spark, data_dir, t) for t in ("score_log", "model_registry")
    )
    request_log = read_table(spark, data_dir, "request_log")
    return monitoring.service_metrics(
        request_log, classify_score_log(score_log, registry)
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative latency histogram for each route."""
    return monitoring.latency_histogram(read_table(spark, data_dir, "request_log"))


def request_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second by route and status in one-minute windows."""
    return monitoring.request_rates(read_table(spark, data_dir, "request_log"))


def mean_latency_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean latency per route in one-minute windows."""
    return monitoring.mean_latency(read_table(spark, data_dir, "request_log"))


def latency_p95_from_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p95 latency and the dashboard histogram estimate per five-minute window."""
    return monitoring.latency_p95(read_table(spark, data_dir, "request_log"))


def latency_p95_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly p95 latency per route without fixed buckets."""
    return monitoring.estimate_latency_p95(read_table(spark, data_dir, "request_log"))


def alerts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged alerts and distinct engines per alert level and five-minute window."""
    return monitoring.alerts_per_window(read_table(spark, data_dir, "alerts"))


def running_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative anomaly and failure rates as of each score."""
    score_log, registry = (
        read_table(spark, data_dir, t) for t in ("score_log", "model_registry")
    )
    return monitoring.running_rates(
        classify_score_log(score_log, registry, "scored_at"), guide=score_log
    )


def scraped_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scraped counter increases and rates in one-minute windows, handling resets."""
    return scraped.counter_rates(read_table(spark, data_dir, "metric_samples"))


def scraped_mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean latency per minute from the scraped sum and count, handling counter resets."""
    return scraped.mean_latency(read_table(spark, data_dir, "metric_samples"))


def scraped_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p95 latency per five-minute window from scraped buckets, handling counter resets."""
    return scraped.latency_p95(read_table(spark, data_dir, "metric_samples"))


def scraped_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest anomaly rate, failure rate and scoring total for each service instance."""
    return scraped.latest_values(read_table(spark, data_dir, "metric_samples"))
