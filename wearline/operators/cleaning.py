"""Validation and deduplication of raw readings, with summaries of the dropped rows.

A reading is valid if its engine ID and cycle are positive and all its measurements are finite.
Valid readings are deduplicated by engine and cycle, keeping the most recently loaded row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from wearline.config import MEASUREMENTS, FeatureSpec
from wearline.frames import (
    aggregate,
    extend,
    extend_without_inlining,
    pad_empty_groups,
    project,
)
from wearline.functions.readings import is_valid_reading
from wearline.operators.series import SeriesLayout, segment_columns

READING_KEY = ("engine_id", "cycle")

_VALID_KEY_CONDITION = "engine_id > 0 AND cycle > 0"
_SKETCH_BITS = 14


def _valid_reading_condition(measurements: Sequence[str] = MEASUREMENTS) -> str:
    return f"(engine_id > 0 AND {is_valid_reading(measurements=measurements)})"


def engine_layout(readings: DataFrame) -> SeriesLayout:
    """Fit a layout with one series per engine, ordered by cycle."""
    return SeriesLayout.fit(
        readings.filter(_VALID_KEY_CONDITION), ["engine_id"], ["cycle"]
    )


def filter_valid_readings(
    raw_df: DataFrame, measurements: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    return raw_df.filter(_valid_reading_condition(measurements))


def filter_invalid_readings(
    raw_df: DataFrame, measurements: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Return the rows that fail validation, with an added `reason` column."""
    # Avoid a plain filter: Catalyst infers exponentially many constraints from a single predicate
    # on this many columns if they are computed or aliased.
    valid_expr = _valid_reading_condition(measurements)
    reason_expr = f"CASE WHEN {valid_expr} THEN NULL WHEN {_VALID_KEY_CONDITION} THEN 'bad_number' ELSE 'bad_key' END"
    return extend_without_inlining(raw_df, reason=reason_expr).filter(
        "reason IS NOT NULL"
    )


def get_latest_readings(
    valid_df: DataFrame, columns: Sequence[str], load_order: str = "reading_id"
) -> DataFrame:
    """Return the key and `columns` of the most recently loaded row for each engine and cycle."""
    key_columns = [*READING_KEY, *segment_columns(valid_df)]
    if not columns:
        return valid_df.select(*key_columns).distinct()
    latest_df = aggregate(
        valid_df,
        key_columns,
        latest=f"max_by(struct({', '.join(columns)}), {load_order})",
    )
    return latest_df.selectExpr(*key_columns, "latest.*")


def clean_readings(
    raw_df: DataFrame,
    columns: Sequence[str] = MEASUREMENTS,
    measurements: Sequence[str] = MEASUREMENTS,
) -> DataFrame:
    """Validate and deduplicate readings, pruning to the key and `columns` before the shuffle."""
    return get_latest_readings(filter_valid_readings(raw_df, measurements), columns)


def clean_series(
    raw_df: DataFrame,
    columns: Sequence[str],
    measurements: Sequence[str] = MEASUREMENTS,
) -> tuple[DataFrame, SeriesLayout]:
    """Return the clean readings and their layout, partitioned for the layout's window functions."""
    layout = engine_layout(raw_df)
    return (
        get_latest_readings(
            layout.gathered(filter_valid_readings(raw_df, measurements)), columns
        ),
        layout,
    )


def engine_lifetimes(
    clean_df: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Return each engine's cycle range and counts of readings, missing cycles and feature rows."""
    return aggregate(
        clean_df,
        ["engine_id"],
        first_cycle="min(cycle)",
        last_cycle="max(cycle)",
        clean_readings="count(*)",
        missing_cycles="max(cycle) - count(*)",
        feature_rows=f"greatest(count(*) - {spec.warm_up}, 0)",
    )


def load_summary(loads: Mapping[str, DataFrame]) -> DataFrame:
    """Count the duplicate, invalid, superseded and clean rows in each named load.

    Counts are rolled up from readings to cycles to engines to keep aggregation groups small.
    """
    keyed_df = reduce(
        DataFrame.unionByName,
        (
            project(
                raw_df,
                "reading_id",
                source=f"'{name}'",
                key=f"if({_valid_reading_condition()}, (engine_id, cycle), NULL)",
            )
            for name, raw_df in loads.items()
        ),
    )
    per_reading_df = aggregate(
        keyed_df, ["source", "key", "reading_id"], stored="count(*)"
    )
    per_cycle_df = aggregate(
        per_reading_df, ["source", "key"], stored="sum(stored)", readings="count(*)"
    )
    per_engine_df = aggregate(
        extend(per_cycle_df, engine_id="key.engine_id"),
        ["source", "engine_id"],
        stored="sum(stored)",
        readings="sum(readings)",
        cycles="count(*)",
    )
    return aggregate(
        pad_empty_groups(
            per_engine_df, "source string", [{"source": name} for name in loads]
        ),
        ["source"],
        stored_rows="coalesce(sum(stored), 0)",
        repeated_rows="coalesce(sum(stored - readings), 0)",
        invalid_rows="coalesce(sum(if(engine_id IS NULL, readings, 0)), 0)",
        superseded_rows="sum(if(engine_id IS NULL, 0, readings - cycles))",
        clean_rows="sum(if(engine_id IS NULL, 0, cycles))",
        engines="count(engine_id)",
    )


def estimate_load_summary(loads: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and estimate distinct engines and cycles (~1% error) per load, with no row shuffle."""

    def summarize_load(name: str, raw_df: DataFrame) -> DataFrame:
        key_exprs = {
            "engines": "engine_id",
            "engine_cycles": "xxhash64(engine_id, cycle)",
        }
        sketches = {
            metric: f"hll_sketch_agg(if({_VALID_KEY_CONDITION}, {key}, NULL), {_SKETCH_BITS})"
            for metric, key in key_exprs.items()
        }
        # The self-union makes the estimate depend only on the HLL registers, not on row order.
        estimates = {
            metric: f"hll_sketch_estimate(hll_union({metric}, {metric}))"
            for metric in key_exprs
        }
        sketches_df = aggregate(raw_df, [], stored_rows="count(*)", **sketches)
        return project(sketches_df, f"'{name}' AS source", "stored_rows", **estimates)

    return reduce(
        DataFrame.unionByName,
        (summarize_load(name, raw_df) for name, raw_df in loads.items()),
    )
