"""Load raw data into typed, labelled tables and quarantine invalid records.

Text is parsed once into a `parsed_*` staging table. Later steps read only the columns they need
from it, so executors do not have to cache the input between steps.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearline.config import MEASUREMENTS, FeatureSpec
from wearline.frames import aggregate, collect_single_row
from wearline.operators import cleaning, labels, lines
from wearline.operators.request_bodies import parse_bodies
from wearline.operators.windows import check_requests
from wearline.session import run_concurrently
from wearline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _quarantine(rejected_df: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    # Rebalance to avoid writing one small file per input partition.
    return warehouse.replace(f"rejected_{name}", rejected_df.hint("rebalance"))


def quarantine_lines(
    parsed_df: DataFrame, warehouse: Warehouse, name: str = "lines"
) -> DataFrame:
    """Overwrite `rejected_<name>` with the lines that cannot be loaded."""
    return _quarantine(lines.rejected_lines(parsed_df), warehouse, name)


def quarantine_readings(
    raw_df: DataFrame,
    warehouse: Warehouse,
    name: str = "readings",
    measurements: Sequence[str] = MEASUREMENTS,
) -> DataFrame:
    """Overwrite `rejected_<name>` with the invalid readings."""
    return _quarantine(
        cleaning.filter_invalid_readings(raw_df, measurements), warehouse, name
    )


def load_training_lines(
    raw_lines_df: DataFrame, warehouse: Warehouse, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Overwrite `train_readings` with labelled readings parsed from run-to-failure lines.

    Lines are deduplicated by engine and cycle, keeping the last one read. Row and engine counts
    are logged and saved as `train_readings_report`.
    """
    columns = spec.measurements
    parsed_df = warehouse.replace(
        "parsed_lines", lines.parse_lines(raw_lines_df, columns)
    )

    def load() -> DataFrame:
        valid_df = lines.select_valid_lines(parsed_df, columns)
        layout = cleaning.engine_layout(valid_df)
        clean_df = cleaning.get_latest_readings(
            layout.gathered(valid_df), columns, load_order="line_id"
        )
        labelled_df = labels.label_failed_engines(clean_df, layout, spec.rul_cap)
        return warehouse.replace(
            "train_readings", labelled_df.drop("cycle_norm", "failure")
        )

    stored_df, _ = run_concurrently(
        warehouse.spark, load, lambda: quarantine_lines(parsed_df, warehouse)
    )
    # Every engine has exactly one reading with rul = 0, so counting those counts the engines.
    report = collect_single_row(
        aggregate(stored_df, [], rows="count(*)", engines="count_if(rul = 0)")
    )
    warehouse.save_document("train_readings_report", report)
    log.info("Loaded %(rows)s readings of %(engines)s engines", report)
    return stored_df


def load_test_set(
    raw_df: DataFrame,
    final_rul_lines_df: DataFrame,
    warehouse: Warehouse,
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Overwrite `test_readings` with the clean readings of truncated series and their true RUL."""

    def load() -> DataFrame:
        clean_df, layout = cleaning.clean_series(
            raw_df, spec.measurements, spec.measurements
        )
        final_rul_df = lines.final_lives(final_rul_lines_df)
        labelled_df = labels.label_test_engines(
            clean_df, final_rul_df, layout, spec.rul_cap, spec.failure_horizon
        )
        return warehouse.replace("test_readings", labelled_df)

    def quarantine() -> DataFrame:
        return quarantine_readings(
            raw_df, warehouse, "test_readings", spec.measurements
        )

    return run_concurrently(warehouse.spark, load, quarantine)[0]


def load_test_lines(
    raw_lines_df: DataFrame,
    final_rul_lines_df: DataFrame,
    warehouse: Warehouse,
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Parse test series from text lines and load them with `load_test_set`."""
    parsed_df = warehouse.replace(
        "parsed_test_lines", lines.parse_lines(raw_lines_df, spec.measurements)
    )
    quarantine_lines(parsed_df, warehouse, "test_lines")
    valid_df = lines.select_valid_lines(parsed_df, spec.measurements)
    readings_df = valid_df.withColumnRenamed("line_id", "reading_id")
    return load_test_set(readings_df, final_rul_lines_df, warehouse, spec)


def _store_accepted_and_rejected(
    validated_df: DataFrame, key: str, warehouse: Warehouse, name: str
) -> DataFrame:
    """Overwrite `accepted_<name>` and `rejected_<name>`, and return their union."""

    def store(status: str, condition: str) -> DataFrame:
        return warehouse.replace(
            f"{status}_{name}", validated_df.filter(condition).dropDuplicates([key])
        )

    accepted_df, rejected_df = run_concurrently(
        warehouse.spark,
        lambda: store("accepted", "reason IS NULL"),
        lambda: store("rejected", "reason IS NOT NULL"),
    )
    return accepted_df.unionByName(rejected_df)


def ingest_requests(
    requests_df: DataFrame, warehouse: Warehouse, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Validate and deduplicate posted windows into `accepted_requests` or `rejected_requests`."""
    return _store_accepted_and_rejected(
        check_requests(requests_df, spec), "request_id", warehouse, "requests"
    )


def ingest_request_bodies(
    bodies_df: DataFrame, warehouse: Warehouse, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Parse and deduplicate JSON requests into `accepted_bodies` or `rejected_bodies`."""
    parsed_df = warehouse.replace(
        "parsed_bodies", parse_bodies(bodies_df, spec.measurements)
    )
    return _store_accepted_and_rejected(parsed_df, "body_id", warehouse, "bodies")
