"""Streaming metrics and alerts from the request log and the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wearline.frames import aggregate, extend, latest_per_key, schema_ddl
from wearline.functions.histograms import LATENCY_BOUNDS, bucket_counts
from wearline.functions.times import FIVE_MINUTES, MINUTE
from wearline.operators import alerts, monitoring
from wearline.operators.monitoring import ROUTE
from wearline.sources.batch_tables import BatchTable, KeyedTable
from wearline.sources.warehouse import Warehouse
from wearline.streaming.job import StreamJob
from wearline.streaming.tallies import IncrementalAggregation


def _compute_request_rates(sums: DataFrame) -> DataFrame:
    return extend(
        sums,
        per_second=f"requests / {MINUTE}",
        mean_seconds="try_divide(total_seconds, timed_requests)",
    ).drop("total_seconds", "timed_requests")


def _estimate_latency_p95(sums: DataFrame) -> DataFrame:
    p95_df = monitoring.with_bucket_p95(sums)
    return p95_df.select("window_start", *ROUTE, "timed_requests", "p95_seconds")


def _compute_totals_and_rates(sums: DataFrame) -> DataFrame:
    total_exprs = {
        name: f"coalesce(sum({name}), 0)" for name in monitoring.SCORE_AGGREGATES
    }
    return extend(aggregate(sums, [], **total_exprs), **monitoring.SCORE_RATES)


REQUEST_RATES = IncrementalAggregation(
    "request_rates",
    id_column="log_id",
    time_column="requested_at",
    sums=monitoring.REQUEST_AGGREGATES,
    labels=(*ROUTE, "status"),
    seconds=MINUTE,
    present=_compute_request_rates,
)
LATENCY_BUCKETS = IncrementalAggregation(
    "latency_buckets",
    id_column="log_id",
    time_column="requested_at",
    sums=bucket_counts("latency_seconds", LATENCY_BOUNDS),
    labels=ROUTE,
    seconds=FIVE_MINUTES,
    slide_seconds=MINUTE,
    present=_estimate_latency_p95,
)
ALERT_COUNTS = IncrementalAggregation(
    "alert_counts",
    id_column="score_id",
    time_column="scored_at",
    sums={"score_count": "count(*)"},
    labels=("alert_level",),
    seconds=FIVE_MINUTES,
)
RUNNING_TOTALS = IncrementalAggregation(
    "running_totals",
    id_column="score_id",
    time_column="scored_at",
    sums=monitoring.SCORE_AGGREGATES,
    present=_compute_totals_and_rates,
)


def _grade_scores(score_log: DataFrame, registry: DataFrame) -> DataFrame:
    scores_df = alerts.filter_successful_scores(score_log)
    return alerts.classify_scores(alerts.with_model_thresholds(scores_df, registry))


def request_rates(
    request_log: DataFrame, warehouse: Warehouse, horizon: str | None = None
) -> StreamJob:
    """Compute request count, requests per second and mean latency by minute, route and status."""
    return REQUEST_RATES.job(request_log, warehouse, horizon)


def sliding_latency_p95(
    request_log: DataFrame, warehouse: Warehouse, horizon: str | None = None
) -> StreamJob:
    """Estimate p95 latency by route from histograms, in 5-minute windows sliding every minute."""
    timed_requests_df = request_log.filter(monitoring.HAS_LATENCY).drop("status")
    return LATENCY_BUCKETS.job(timed_requests_df, warehouse, horizon)


def alert_counts(
    score_log: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    horizon: str | None = None,
) -> StreamJob:
    """Count scores by 5-minute window and alert level, including NORMAL."""
    levels_df = _grade_scores(score_log, registry).select(
        "score_id", "scored_at", "alert_level"
    )
    return ALERT_COUNTS.job(levels_df, warehouse, horizon)


def running_totals(
    score_log: DataFrame, registry: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Maintain one row with the running score count and anomaly and failure totals and rates."""
    flags_df = _grade_scores(score_log, registry).select(
        "score_id", "is_anomaly", "is_failure"
    )
    return RUNNING_TOTALS.job(flags_df, warehouse)


def score_alerts(
    score_log: DataFrame, registry: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Append each score that is not NORMAL to `score_alerts`, exactly once."""
    alerts_df = alerts.filter_alerts(_grade_scores(score_log, registry)).select(
        "score_id",
        "engine_id",
        "scored_at",
        "anomaly_score",
        "failure_probability",
        "alert_level",
        "recommended_action",
    )
    table = BatchTable(warehouse, "score_alerts", schema_ddl(alerts_df))
    table.create()

    def append(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_id, batch_df)

    deduplicated_df = alerts_df.dropDuplicates(["score_id"])
    return StreamJob("score_alerts", warehouse, deduplicated_df, append, table.read)


def engine_status(
    score_log: DataFrame, registry: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Upsert each engine's latest score, anomaly level and alert level into `engine_status`."""
    order_by = "struct(scored_at, score_id)"
    scores_df = _grade_scores(score_log, registry).select(
        "engine_id",
        "score_id",
        "scored_at",
        "forecast",
        "anomaly_score",
        "failure_probability",
        "anomaly_level",
        "alert_level",
    )
    latest_df = latest_per_key(scores_df, ["engine_id"], order_by)
    table = KeyedTable(warehouse, "engine_status", schema_ddl(latest_df), ["engine_id"])

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_id, batch_df)

    return StreamJob(
        "engine_status", warehouse, latest_df, upsert, table.read, output_mode="update"
    )
