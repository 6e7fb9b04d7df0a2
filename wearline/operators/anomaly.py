"""Anomaly scores from forecast errors and forecast volatility, and thresholds learned from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearline.config import RESIDUAL_WINDOW, SCORING_WINDOW, FeatureSpec
from wearline.frames import aggregate, extend, project
from wearline.functions.alert_rules import ANOMALY_LEVELS, anomaly_level
from wearline.functions.numbers import double, finite, total
from wearline.operators.percentiles import exact_percentiles
from wearline.operators.series import SeriesLayout
from wearline.session import checkpointed

THRESHOLD_PERCENTILES = {"warning": 0.9, "critical": 0.98}

# Number of forecasts produced by a full scoring window.
VOLATILITY_WINDOW = SCORING_WINDOW - FeatureSpec().warm_up

# Floating-point tolerance: scores that differ by less than this are treated as equal.
TOLERANCE = double(1e-9)

_SCORE_SUMMARY = {
    "score_count": "count(*)",
    "mean": "avg(score)",
    "std": "stddev_pop(score)",
}
_THRESHOLD_COLUMNS = ("score_count", *THRESHOLD_PERCENTILES, "mean", "std")


def clean_forecasts(
    predictions: DataFrame, layout: SeriesLayout | None = None, also: Sequence[str] = ()
) -> DataFrame:
    """Return each model's distinct finite forecasts, with their label and the columns in `also`.

    If `layout` is given, the result is partitioned for its window functions.
    """
    columns = ["model_id", "engine_id", "cycle", "actual_rul", "predicted_rul", *also]
    forecasts = predictions.filter(finite("predicted_rul")).selectExpr(*columns)
    return (layout.gathered(forecasts) if layout else forecasts).distinct()


def add_residual_scores(
    forecasts: DataFrame, layout: SeriesLayout, window: int = RESIDUAL_WINDOW
) -> DataFrame:
    """Add `residual` and `score`, the absolute residual divided by its `window`-row rolling stddev.

    The layout defines each series: a single engine, or all engines concatenated in order.
    Where the stddev is null or effectively zero, the score is the absolute residual.
    """
    residuals_df = layout.with_context(
        extend(forecasts, residual="actual_rul - predicted_rul"), window - 1
    )
    stddev_expr = (
        f"stddev_samp(residual) OVER ({layout.window} ROWS {window - 1} PRECEDING)"
    )
    scored_df = extend(
        extend(residuals_df, _spread=stddev_expr),
        score=f"abs(residual) / if(_spread >= {TOLERANCE}, _spread, 1D)",
    )
    return layout.own_rows(scored_df).drop("_spread")


def per_engine_layout(forecasts: DataFrame) -> SeriesLayout:
    """Fit a layout with one series per model and engine, ordered by cycle."""
    return SeriesLayout.fit(forecasts, ["model_id", "engine_id"], ["cycle"])


def per_model_layout(forecasts: DataFrame, keys: Sequence[str]) -> SeriesLayout:
    """Fit the layout used to learn thresholds: one series per model, spanning all engines."""
    return SeriesLayout.fit(forecasts, keys, ["engine_id", "cycle"])


def sequence_scores(
    forecasts: DataFrame, layout: SeriesLayout, window: int = RESIDUAL_WINDOW
) -> DataFrame:
    """Return residual scores, checkpointing large results because ranking reads them repeatedly."""
    scores = add_residual_scores(forecasts, layout, window).select(
        *layout.keys, *layout.order, "score"
    )
    return checkpointed(scores) if layout.cuts else scores


def learn_thresholds(scores: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Compute exact `warning` and `critical` score percentiles, `mean` and `std` per series."""
    score_layout = layout.reordered(scores, ["score", *layout.order])
    thresholds = exact_percentiles(
        scores, score_layout, THRESHOLD_PERCENTILES, **_SCORE_SUMMARY
    )
    return thresholds.select(*layout.keys, *_THRESHOLD_COLUMNS)


def estimate_thresholds(
    scores: DataFrame, keys: Sequence[str], accuracy: int = 2000
) -> DataFrame:
    """Approximate `learn_thresholds` in one pass, with relative rank error up to 1 / `accuracy`."""
    fractions = f"array({', '.join(map(double, THRESHOLD_PERCENTILES.values()))})"
    percentiles_expr = f"percentile_approx(score, {fractions}, {accuracy})"
    estimates = {
        name: f"{percentiles_expr}[{index}]"
        for index, name in enumerate(THRESHOLD_PERCENTILES)
    }
    return aggregate(scores, keys, **_SCORE_SUMMARY, **estimates).select(
        *keys, *_THRESHOLD_COLUMNS
    )


def count_anomaly_levels(
    scores: DataFrame, thresholds: DataFrame, layout: SeriesLayout
) -> DataFrame:
    """Count low, medium and high scores and find the maximum score per series and engine."""
    classified_df = extend(
        layout.attach(scores, thresholds.select(*layout.keys, *THRESHOLD_PERCENTILES)),
        level=anomaly_level(f"score + {TOLERANCE}", "warning", "critical"),
    )
    counts = {
        f"{level}_count": f"count_if(level = '{level}')" for level in ANOMALY_LEVELS
    }
    return aggregate(
        classified_df, [*layout.keys, "engine_id"], **counts, max_score="max(score)"
    )


def add_volatility(forecasts: DataFrame, window: str, window_size: int) -> DataFrame:
    """Add `volatility`, the detrended standard deviation of the last `forecast_count` forecasts.

    A healthy engine's forecast declines steadily, so only deviations from a linear trend count.
    This is a rolling `detrended_stddev`, computed from lag differences like the sensor features.
    """
    lag_diffs = {
        f"_gap{offset}": f"lag(predicted_rul, {offset}, predicted_rul) OVER ({window}) - predicted_rul"
        for offset in range(1, window_size)
    }
    sums_df = extend(
        extend(
            forecasts,
            _n=f"double(least(row_number() OVER ({window}), {window_size}))",
            **lag_diffs,
        ),
        _sum=total(list(lag_diffs)),
        _squares=total([f"{diff} * {diff}" for diff in lag_diffs]),
        _moment=total(
            [f"{offset}D * {diff}" for offset, diff in enumerate(lag_diffs, start=1)]
        ),
    )
    explained_sum_squares = (
        "pow(_moment - (_n - 1D) * 0.5D * _sum, 2) / (_n * (_n * _n - 1D) / 12D)"
    )
    residual_sum_squares = (
        f"greatest(_squares - _sum * _sum / _n - {explained_sum_squares}, 0D)"
    )
    return project(
        sums_df,
        *forecasts.columns,
        forecast_count="bigint(_n)",
        volatility=f"if(_n > 2D, sqrt({residual_sum_squares} / _n), 0D)",
    )


def rolling_volatility(
    forecasts: DataFrame, layout: SeriesLayout, window_size: int = VOLATILITY_WINDOW
) -> DataFrame:
    """Apply `add_volatility` to each series in the layout."""
    return layout.own_rows(
        add_volatility(
            layout.with_context(forecasts, window_size - 1), layout.window, window_size
        )
    )
