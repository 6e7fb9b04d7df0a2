"""Condition monitoring of engine fleets on Spark.

--data is a folder of input tables, and --warehouse is where tables, models and logs are kept.
"""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wearline.config import TASKS, FeatureSpec, TrainingSettings
from wearline.jobs import ingest, scoring, training
from wearline.jobs.benchmark import benchmark_models
from wearline.jobs.features import IncrementalFeatureTable
from wearline.models.store import ModelStore
from wearline.operators.alerts import get_latest_alerts
from wearline.operators.validation import cast_readings, raw_violations
from wearline.plans.catalog import all_queries
from wearline.session import build_session
from wearline.sources.alert_log import AlertLog
from wearline.sources.tables import read_table, stream_table
from wearline.sources.text import read_lines, read_numbered_lines, stream_lines
from wearline.sources.warehouse import Warehouse
from wearline.streaming import ingest as ingest_streams
from wearline.streaming import monitoring as monitoring_streams
from wearline.streaming import scoring as scoring_streams

# Scoring jobs and streams by name, as (job function, input table).
SCORING_JOBS = {
    "requests": (scoring.score_requests, "score_requests"),
    "distribution": (scoring.score_distribution, "score_requests"),
    "fleet": (scoring.score_fleet, "field_readings"),
    "history": (scoring.backfill_scores, "field_readings"),
    "readings": (scoring.predict_readings, "field_readings"),
}
STREAMS = {
    "lines": (ingest_streams.ingest_lines, None),
    "readings": (ingest_streams.deduplicate_readings, "field_readings"),
    "late-readings": (ingest_streams.record_late_readings, "field_readings"),
    "features": (scoring_streams.current_features, "field_readings"),
    "scores": (scoring_streams.current_scores, "field_readings"),
    "requests": (scoring_streams.score_bodies, "request_bodies"),
    "alerts": (monitoring_streams.score_alerts, "score_log"),
    "engine-status": (monitoring_streams.engine_status, "score_log"),
    "alert-counts": (monitoring_streams.alert_counts, "score_log"),
    "totals": (monitoring_streams.running_totals, "score_log"),
    "request-rates": (monitoring_streams.request_rates, "request_log"),
    "latency": (monitoring_streams.sliding_latency_p95, "request_log"),
}


def _resolve_training_settings(options: Namespace) -> TrainingSettings:
    path = options.settings
    settings = TrainingSettings.from_file(path) if path else TrainingSettings()
    return (
        replace(settings, use_cycle_norm=False)
        if options.without_cycle_norm
        else settings
    )


def _resolve_feature_spec(spark: SparkSession, options: Namespace) -> FeatureSpec:
    """Resolve the feature spec from --settings, then the current release, then the defaults."""
    if options.settings:
        return TrainingSettings.from_file(options.settings).features
    if options.warehouse:
        return ModelStore(Warehouse(spark, options.warehouse)).settings().features
    return FeatureSpec()


def _load_training_data(
    spark: SparkSession, options: Namespace
) -> training.TrainingData:
    settings = _resolve_training_settings(options)
    raw_df = read_table(spark, options.data, "readings", settings.features.measurements)
    return training.prepare_readings(raw_df, settings)


def _validate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate a Parquet table of readings against the schema."""
    raw_df = spark.read.parquet(options.readings)
    measurements = _resolve_feature_spec(spark, options).measurements
    return raw_violations(raw_df, options.strict, measurements=measurements).filter(
        "violations > 0"
    )


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load text files of failed engines or, with --final-lives, of unfinished series."""
    lines_df = read_lines(spark, options.files)
    warehouse = Warehouse(spark, options.warehouse)
    spec = _resolve_feature_spec(spark, options)
    if options.final_lives:
        return ingest.load_test_lines(
            lines_df, read_numbered_lines(spark, options.final_lives), warehouse, spec
        )
    return ingest.load_training_lines(lines_df, warehouse, spec)


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply an incremental load of readings to the feature table."""
    spec = _resolve_feature_spec(spark, options)
    table = IncrementalFeatureTable(Warehouse(spark, options.warehouse), spec)
    raw_df = cast_readings(spark.read.parquet(options.readings), spec.measurements)
    table.apply_load(raw_df, options.load_no)
    return table.read().groupBy("load_no").count()


def _train(spark: SparkSession, options: Namespace) -> dict:
    """Train models on text files or the readings table, and deploy them."""
    warehouse = Warehouse(spark, options.warehouse)
    settings = _resolve_training_settings(options)
    kwargs = {
        "tasks": list(dict.fromkeys(options.models)),
        "log_run": not options.skip_run_log,
    }
    if options.files:
        lines_df = read_lines(spark, options.files)
        return training.group_metrics_by_section(
            training.train_from_lines(lines_df, warehouse, settings, **kwargs)
        )
    data = _load_training_data(spark, options)
    return training.group_metrics_by_section(
        training.train_models(data, warehouse, **kwargs)
    )


def _benchmark(spark: SparkSession, options: Namespace) -> DataFrame:
    """Benchmark the baseline models against challenger models."""
    data = _load_training_data(spark, options)
    return benchmark_models(
        data, Warehouse(spark, options.warehouse), options.budget_seconds
    )


def _evaluate(spark: SparkSession, options: Namespace) -> dict:
    """Evaluate the deployed forecast model against the true remaining useful life."""
    warehouse = Warehouse(spark, options.warehouse)
    raw_df = read_table(
        spark,
        options.data,
        "field_readings",
        _resolve_feature_spec(spark, options).measurements,
    )
    scoring.evaluate_on_test_set(
        raw_df, read_table(spark, options.data, "final_rul"), warehouse
    )
    return warehouse.load_document("test_metrics")


def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a scoring job with the deployed models."""
    job, table = SCORING_JOBS[options.subject]
    df = read_table(
        spark, options.data, table, _resolve_feature_spec(spark, options).measurements
    )
    return job(df, Warehouse(spark, options.warehouse))


def _stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a stream from its last checkpoint. For `lines`, --data is the folder of text files."""
    make_job, table = STREAMS[options.name]
    job_params = inspect.signature(make_job).parameters
    if options.horizon and "horizon" not in job_params:
        raise SystemExit(
            f"The {options.name} stream has no time windows, so it takes no --horizon"
        )
    if options.settings and "spec" not in job_params:
        raise SystemExit(f"The {options.name} stream takes no --settings")
    spec = _resolve_feature_spec(spark, options)
    files_per_batch = options.files_per_batch
    if table:
        inputs = [
            stream_table(spark, options.data, table, files_per_batch, spec.measurements)
        ]
    else:
        inputs = [stream_lines(spark, options.data, files_per_batch)]
    if table == "score_log":
        inputs.append(read_table(spark, options.data, "model_registry"))
    optional_args = {"horizon": options.horizon, "spec": spec}
    kwargs = {
        name: value
        for name, value in optional_args.items()
        if value and name in job_params
    }
    job = make_job(*inputs, Warehouse(spark, options.warehouse), **kwargs)
    return job.drain(options.interval)


def _list_alerts(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the most recent alerts."""
    return get_latest_alerts(
        AlertLog(Warehouse(spark, options.warehouse)).read(), options.rows
    )


def _get_status(spark: SparkSession, options: Namespace) -> dict:
    """Report whether both models load and which training runs produced them."""
    store = ModelStore(Warehouse(spark, options.warehouse))
    manifest = store.manifest()
    loaded = set(store.current().models) == set(TASKS)
    return {
        "models_loaded": loaded,
        "release": manifest["release"],
        "runs": manifest["runs"],
    }


def _list_expired_folders(spark: SparkSession, options: Namespace) -> list[str]:
    """List the folders that are no longer referenced by any table."""
    return Warehouse(spark, options.warehouse).expired_folders()


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query."""
    result = all_queries()[options.name](spark, options.data)
    if not options.output:
        return result
    result.write.parquet(options.output)
    return spark.read.parquet(options.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wearline", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *required_flags: str
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler, settings=None, warehouse=None)
        for flag in required_flags:
            sub.add_argument(flag, required=True)
        sub.add_argument("--rows", type=int, default=100, help="result rows to show")
        return sub

    add_command("validate", _validate, "--readings").add_argument(
        "--strict", action="store_true", help="fail on any violation"
    )
    add_command("ingest", _ingest, "--files", "--warehouse").add_argument(
        "--final-lives",
        help="file whose line n holds the cycles that engine n had left",
    )
    add_command("refresh", _refresh, "--readings", "--warehouse").add_argument(
        "--load-no", type=int, required=True, help="a load is applied once"
    )

    train = add_command("train", _train, "--warehouse")
    source = train.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="run-to-failure text files")
    source.add_argument("--data")
    train.add_argument("--models", nargs="+", choices=TASKS, default=TASKS)
    train.add_argument("--skip-run-log", action="store_true")
    benchmark = add_command("benchmark", _benchmark, "--data", "--warehouse")
    benchmark.add_argument(
        "--budget-seconds", type=float, default=120, help="for each task's challengers"
    )
    for sub in (train, benchmark):
        sub.add_argument(
            "--without-cycle-norm", action="store_true", help="for engines in service"
        )

    add_command("evaluate", _evaluate, "--data", "--warehouse")
    add_command("score", _score, "--data", "--warehouse").add_argument(
        "subject", choices=SCORING_JOBS
    )

    stream = add_command("stream", _stream, "--data", "--warehouse")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )
    stream.add_argument(
        "--horizon", help="such as '2 hours'; ignore rows that are later than this"
    )
    stream.add_argument("--files-per-batch", type=int)

    for name in ("validate", "ingest", "refresh", "train", "benchmark", "stream"):
        subparsers.choices[name].add_argument(
            "--settings", help="JSON file of settings to change"
        )

    add_command("alerts", _list_alerts, "--warehouse")
    add_command("status", _get_status, "--warehouse")
    add_command("expired", _list_expired_folders, "--warehouse")
    query = add_command("query", _query, "--data")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--output", help="new folder for the whole result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wearline").setLevel(logging.INFO)
    result = options.run(build_session(options.master), options)
    if isinstance(result, DataFrame):
        result.show(options.rows, truncate=60)
    else:
        print(json.dumps(result, indent=2))
