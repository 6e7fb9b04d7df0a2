"""Build, split, audit and incrementally update stored feature tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from wearline.config import FeatureSpec, TrainingSettings
from wearline.frames import aggregate, extend
from wearline.jobs.ingest import quarantine_readings
from wearline.operators import validation
from wearline.operators.cleaning import (
    READING_KEY,
    clean_readings,
    clean_series,
    engine_layout,
)
from wearline.operators.features import (
    add_features,
    feature_keys,
    feature_table,
    drop_warm_up_rows,
)
from wearline.operators.series import SEGMENT, SeriesLayout
from wearline.operators.split import check_split, assign_split, filter_by_split
from wearline.session import checkpointed, run_concurrently
from wearline.sources.batch_tables import KeyedTable, WideTable
from wearline.sources.table_folders import PARTITION_COLUMN
from wearline.sources.tables import double_columns_ddl
from wearline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FEATURE_TABLE = "train_features"
_SPLIT_TABLES = {"train": "train_split", "val": "val_split"}


def store_features(
    clean_df: DataFrame,
    layout: SeriesLayout,
    warehouse: Warehouse,
    spec: FeatureSpec = FeatureSpec(),
    name: str = FEATURE_TABLE,
    split_by: TrainingSettings | None = None,
) -> DataFrame:
    """Overwrite the feature table and save its ordered feature list as `<name>_columns`.

    If `split_by` is set, also write the train/validation splits, which share the table's files.
    """

    def write_splits(split_df: DataFrame) -> list[DataFrame]:
        features_df = feature_table(clean_df, layout, spec, split_df)
        return warehouse.replace_with_parts(name, features_df, "split", _SPLIT_TABLES)

    if split_by:
        store_split(
            feature_keys(clean_df, layout, spec),
            layout,
            warehouse,
            split_by,
            write_splits,
        )
        stored_df = warehouse.read(name)
    else:
        stored_df = warehouse.replace(name, feature_table(clean_df, layout, spec))
    warehouse.save_document(f"{name}_columns", spec.columns())
    return stored_df


def build_feature_table(
    raw_df: DataFrame,
    warehouse: Warehouse,
    spec: FeatureSpec = FeatureSpec(),
    name: str = FEATURE_TABLE,
    split_by: TrainingSettings | None = None,
) -> DataFrame:
    """Quarantine invalid readings and store the features computed from the clean ones."""
    clean_df, layout = clean_series(raw_df, spec.sensors, spec.measurements)
    stored_df, _ = run_concurrently(
        warehouse.spark,
        lambda: store_features(clean_df, layout, warehouse, spec, name, split_by),
        lambda: quarantine_readings(raw_df, warehouse, measurements=spec.measurements),
    )
    return stored_df


def store_split(
    features_df: DataFrame,
    layout: SeriesLayout,
    warehouse: Warehouse,
    settings: TrainingSettings = TrainingSettings(),
    write_splits: Callable[[DataFrame], list[DataFrame]] | None = None,
) -> DataFrame:
    """Overwrite `train_split` and `val_split`, and validate them against `features_df`.

    By default the splits are copied from `features_df`. If `write_splits` is given, it writes them
    from the split assignments, and `features_df` only needs the key columns.

    Returns the `engine_split` table, which holds each engine's split and row count.
    """

    def copy_split(split_name: str) -> DataFrame:
        return warehouse.replace(
            _SPLIT_TABLES[split_name],
            filter_by_split(features_df, split_df, split_name, layout),
        )

    engines_df = checkpointed(
        aggregate(features_df, ["engine_id"], feature_rows="count(*)")
    )
    assignments_df = assign_split(
        engines_df, settings.validation_share, settings.split_seed
    )
    split_df = warehouse.replace("engine_split", assignments_df)
    if write_splits:
        train_df, val_df = write_splits(split_df)
    else:
        train_df, val_df = run_concurrently(
            warehouse.spark, *(partial(copy_split, name) for name in _SPLIT_TABLES)
        )
    check_split(features_df, train_df, val_df)
    return split_df


def check_feature_table(warehouse: Warehouse, name: str = FEATURE_TABLE) -> DataFrame:
    """Return the feature schema violations in a stored table, which must match its feature list."""
    features_df = warehouse.read(name)
    return validation.feature_violations(
        features_df, warehouse.load_document(f"{name}_columns")
    )


def audit_feature_table(warehouse: Warehouse, name: str = FEATURE_TABLE) -> DataFrame:
    """Profile each feature of the stored table, raising if it violates the feature schema."""
    features_df = warehouse.read(name)
    columns = warehouse.load_document(f"{name}_columns")
    validation.fail_on_violations(validation.feature_violations(features_df, columns))
    return validation.profile_features(features_df, columns)


class IncrementalFeatureTable:
    """Feature table for in-service engines, updated incrementally with each load.

    A load may contain new, late-arriving and corrected readings. Only feature rows whose lookback
    window includes one of them are recomputed. A row's `load_no` is the highest in its window.
    """

    def __init__(self, warehouse: Warehouse, spec: FeatureSpec = FeatureSpec()) -> None:
        base_ddl = "engine_id bigint, cycle bigint, load_no int"
        self._warehouse = warehouse
        self._spec = spec
        self._columns = spec.columns(cycle_norm=False)
        self._readings = KeyedTable(
            warehouse,
            "live_feature_readings",
            f"{base_ddl}, reading_id bigint, {double_columns_ddl(spec.sensors)}",
            READING_KEY,
        )
        self._features = WideTable(
            warehouse,
            "live_features",
            f"{base_ddl}, {double_columns_ddl(self._columns)}",
            READING_KEY,
        )

    def read(self) -> DataFrame:
        return self._features.read()

    def apply_load(self, raw_df: DataFrame, load_no: int) -> None:
        """Apply a load, skipping it if `load_no` is already applied. Loads may arrive out of order.

        An interrupted load must be retried before any other load is applied.
        """
        batch_no = self._enrol(load_no)
        last_batch_no = self._features.last_batch()
        if last_batch_no is not None and batch_no <= last_batch_no:
            log.info("Load %d is already applied", load_no)
            return
        spec = self._spec
        clean_df = clean_readings(
            raw_df, ["reading_id", *spec.sensors], spec.measurements
        )
        incoming_df = extend(clean_df, load_no=str(load_no))
        if last_batch_no is None:
            self._readings.write(batch_no, incoming_df)
            readings_df = self._readings.read()
            layout = engine_layout(readings_df)
        else:
            changes_df = checkpointed(self._not_outdated(incoming_df, batch_no))
            self._readings.write(batch_no, changes_df)
            stored_df = self._readings.read(near=changes_df)
            layout = engine_layout(stored_df)
            readings_df = checkpointed(self._around(changes_df, stored_df, layout))

        # Repartition the readings by output partition so the features need no shuffle on write.
        history_df = layout.with_context(readings_df.drop("reading_id"), spec.look_back)
        partition_columns = (
            [PARTITION_COLUMN, SEGMENT] if layout.cuts else [PARTITION_COLUMN]
        )
        window = replace(layout, keys=(PARTITION_COLUMN, *layout.keys)).window
        over_lookback = f"OVER ({window} ROWS {spec.look_back} PRECEDING)"
        flagged_df = extend(
            self._features.placed(history_df).repartition(*partition_columns),
            _newest_load=f"max(load_no) {over_lookback}",
            _affected=f"bool_or(load_no = {load_no}) {over_lookback}",
        )
        features_df = drop_warm_up_rows(add_features(flagged_df, window, spec), spec)
        affected_df = layout.own_rows(features_df).filter("_affected")
        columns = [
            PARTITION_COLUMN,
            *READING_KEY,
            "_newest_load AS load_no",
            *self._columns,
        ]
        self._features.write(batch_no, affected_df.selectExpr(*columns))

    def _enrol(self, load_no: int) -> int:
        """Register the load if it is new and return its batch number (index in arrival order)."""
        files = self._warehouse.files
        folder = self._warehouse.path("live_feature_loads")
        manifests = [name for name in files.names(folder) if name.endswith(".json")]
        started_loads = (
            files.read_json(f"{folder}/{manifests[-1]}") if manifests else []
        )
        if load_no not in started_loads:
            if started_loads and self._features.last_batch() != len(started_loads) - 1:
                raise RuntimeError(
                    f"Load {started_loads[-1]} was interrupted; apply it again first"
                )
            started_loads.append(load_no)
            files.publish_json(f"{folder}/{len(started_loads):08d}.json", started_loads)
        return started_loads.index(load_no)

    def _not_outdated(self, incoming_df: DataFrame, batch_no: int) -> DataFrame:
        stored_df = self._readings.read(before=batch_no, near=incoming_df)
        key_conditions = [stored_df[key] == incoming_df[key] for key in READING_KEY]
        return incoming_df.join(
            stored_df,
            [*key_conditions, stored_df.reading_id >= incoming_df.reading_id],
            "left_anti",
        )

    def _around(
        self, changes_df: DataFrame, stored_df: DataFrame, layout: SeriesLayout
    ) -> DataFrame:
        """Return each changed engine's readings from its first change on, plus lookback rows."""
        first_changes_df = aggregate(
            changes_df, ["engine_id"], _first_change="min(cycle)"
        )
        readings_df = layout.attach(stored_df, first_changes_df)
        lookback_df = extend(
            readings_df.filter("cycle < _first_change"),
            _distance="dense_rank() OVER (PARTITION BY engine_id ORDER BY cycle DESC)",
        ).filter(f"_distance <= {self._spec.look_back}")
        return readings_df.filter("cycle >= _first_change").unionByName(
            lookback_df.drop("_distance")
        )
