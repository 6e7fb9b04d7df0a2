"""Lag, rolling, delta and trend features over each engine's readings.

The window operator only fetches the previous readings, as one struct per lag. All statistics are
then computed from the differences between those readings and the current one. This is several
times faster than a sliding aggregate per feature, and the small differences avoid precision loss:
a stuck sensor has a standard deviation and a slope of exactly 0.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from wearline.config import FeatureSpec
from wearline.frames import extend, project
from wearline.functions.numbers import total
from wearline.operators.cleaning import READING_KEY
from wearline.operators.labels import add_life_columns
from wearline.operators.series import SeriesLayout, segment_columns
from wearline.operators.stretches import NON_OVERLAP_INDEXES

POSITION = "_position"


def add_features(
    readings: DataFrame, window: str, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Add the row's `POSITION` in `window` and every per-sensor feature.

    Near the start of a series, lags are null and the other features use the available rows.
    """
    current = extend(readings, _back0=f"struct({', '.join(spec.sensors)})")
    # Missing lags default to the current reading, so their difference of 0 leaves sums unchanged.
    lag_exprs = {
        f"_back{lag}": f"lag(_back0, {lag}, _back0) OVER ({window})"
        for lag in range(1, spec.look_back + 1)
    }
    history = extend(
        current, **{POSITION: f"row_number() OVER ({window})"}, **lag_exprs
    )
    sums_df = extend(history, **_window_sum_expressions(spec))
    return project(sums_df, *readings.columns, POSITION, **_features(spec))


def _window_sum_expressions(spec: FeatureSpec) -> dict[str, str]:
    """Return SQL for window row counts and sums of plain, squared and lag-weighted differences."""
    sizes = sorted({*spec.rolling_windows, spec.trend_window})
    sums = {f"_n{size}": f"double(least({POSITION}, {size}))" for size in sizes}
    for sensor in spec.sensors:
        diffs = [
            f"(_back{lag}.{sensor} - _back0.{sensor})" for lag in range(1, max(sizes))
        ]
        for size in sizes:
            sums[f"_{sensor}_sum{size}"] = total(diffs[: size - 1])
        for size in spec.rolling_windows:
            sums[f"_{sensor}_squares{size}"] = total(
                [f"{d} * {d}" for d in diffs[: size - 1]]
            )
        weighted = [f"{lag}D * {diff}" for lag, diff in enumerate(diffs, start=1)]
        sums[f"_{sensor}_moment"] = total(weighted[: spec.trend_window - 1])
    return sums


def _features(spec: FeatureSpec) -> dict[str, str]:
    features = {}
    for sensor in spec.sensors:
        for lag in spec.lags:
            features[f"{sensor}_lag_{lag}"] = (
                f"if({POSITION} > {lag}, _back{lag}.{sensor}, NULL)"
            )
        for size in spec.rolling_windows:
            n = f"_n{size}"
            diff_sum = f"_{sensor}_sum{size}"
            sq_sum = f"_{sensor}_squares{size}"
            variance = (
                f"({sq_sum} - {diff_sum} * {diff_sum} / {n}) / greatest({n} - 1D, 1D)"
            )
            features[f"{sensor}_rmean_{size}"] = f"_back0.{sensor} + {diff_sum} / {n}"
            features[f"{sensor}_rstd_{size}"] = f"sqrt({variance})"
        features[f"{sensor}_delta"] = f"_back0.{sensor} - _back1.{sensor}"
        n = f"_n{spec.trend_window}"
        diff_sum = f"_{sensor}_sum{spec.trend_window}"
        position_sq_sum = f"greatest({n} * ({n} * {n} - 1D) / 12D, 0.5D)"
        co_moment = f"(({n} - 1D) * 0.5D * {diff_sum} - _{sensor}_moment)"
        features[f"{sensor}_trend"] = f"{co_moment} / {position_sq_sum}"
    return features


def drop_warm_up_rows(
    features_df: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Keep only rows with enough history for every feature."""
    return features_df.filter(f"{POSITION} > {spec.warm_up}")


def compute_sensor_features(
    clean_df: DataFrame, layout: SeriesLayout, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Compute per-sensor features for every reading, including warm-up rows."""
    context_df = layout.with_context(clean_df, spec.look_back)
    return layout.own_rows(add_features(context_df, layout.window, spec))


def feature_table(
    clean_df: DataFrame,
    layout: SeriesLayout,
    spec: FeatureSpec = FeatureSpec(),
    split: DataFrame | None = None,
) -> DataFrame:
    """Return the key, `rul` label and all features for each reading that has a full history.

    If the engines' `split` is given, rows include that column and are sorted by it within each
    partition. The join and sort run on the readings to avoid doing so on the wider feature rows.
    """
    readings = clean_df.selectExpr(
        *READING_KEY, *segment_columns(clean_df), *spec.sensors
    )
    context_df = layout.with_context(readings, spec.look_back, with_last=True)
    split_cols = [] if split is None else ["split"]
    if split_cols:
        context_df = layout.with_facts(
            context_df, split.select(*layout.keys, *split_cols), "left"
        )
    window = replace(layout, keys=(*split_cols, *layout.keys)).window
    labelled_df = add_life_columns(context_df, window, spec.rul_cap)
    features_df = add_features(labelled_df, window, spec)
    complete_df = layout.own_rows(drop_warm_up_rows(features_df, spec))
    return complete_df.selectExpr(*READING_KEY, "rul", *spec.columns(), *split_cols)


def feature_keys(
    clean_df: DataFrame, layout: SeriesLayout, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Return the keys of `feature_table` without shuffling any measurement columns."""
    keys_df = layout.with_context(
        clean_df.select(*READING_KEY, *segment_columns(clean_df)), spec.warm_up
    )
    numbered_df = extend(keys_df, **{POSITION: f"row_number() OVER ({layout.window})"})
    return layout.own_rows(drop_warm_up_rows(numbered_df, spec)).select(*READING_KEY)


def compute_chunk_features(
    chunks: DataFrame, spec: FeatureSpec, *keep_cols: str
) -> DataFrame:
    """Compute `feature_table` rows plus `keep_cols` from `pack_chunks` output, with no shuffle."""
    lag_exprs = {
        f"_back{lag}": f"readings[if(_i < {lag}, _i, _i - {lag})].measured"
        for lag in range(spec.look_back + 1)
    }
    current_exprs = {
        name: f"readings[_i].{name}" for name in ("cycle", "rul", "cycle_norm")
    }
    current_exprs[POSITION] = "first_position + _i"
    # Explode only the indexes, so passes that just count or weight rows skip the lag lookups.
    indexed_df = extend(chunks, _i=f"explode({NON_OVERLAP_INDEXES})")
    history = project(indexed_df, "engine_id", *keep_cols, **current_exprs, **lag_exprs)
    sums_df = extend(history, **_window_sum_expressions(spec))
    features_df = project(sums_df, *history.columns, "_back0.*", **_features(spec))
    return features_df.selectExpr(*READING_KEY, "rul", *spec.columns(), *keep_cols)


def feature_arrays(spec: FeatureSpec = FeatureSpec()) -> dict[str, str]:
    """Return SQL expressions that pack each feature family into one array across all sensors."""
    return {
        family: f"array({', '.join(names)})"
        for family, names in spec.families().items()
    }
