"""The features of stretches as NumPy matrices, for learners that sum over them inside tasks.

Sending a task the readings moves a ninth of the values that sending it the features would. The
arithmetic is that of `features`, operation by operation, so both give the same bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from wearline.config import FeatureSpec

# Few enough for the processor's cache to hold the history of one sensor.
_EXAMPLES_PER_BATCH = 6_000


def build_chunk_matrices(
    stretches: pa.RecordBatch, spec: FeatureSpec, columns: Sequence[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The `columns` as (feature, example), and the examples' places among the batch's readings."""
    sizes = stretches["readings"].value_lengths().to_numpy()
    readings = stretches["readings"].flatten()
    indexes = np.arange(len(readings)) - np.repeat(sizes.cumsum() - sizes, sizes)
    positions = np.repeat(stretches["first_position"].to_numpy(), sizes) + indexes
    own = np.flatnonzero(indexes >= np.repeat(stretches["earlier"].to_numpy(), sizes))
    row_of = {name: row for row, name in enumerate(columns)}
    measured = {
        name: readings.field("measured").field(name).to_numpy() for name in spec.sensors
    }
    for start in range(0, len(own), _EXAMPLES_PER_BATCH):
        places = own[start : start + _EXAMPLES_PER_BATCH]
        earlier = [
            places - rows * (indexes[places] >= rows)
            for rows in range(spec.look_back + 1)
        ]
        matrix = np.empty((len(columns), len(places)))
        if "cycle_norm" in row_of:
            matrix[row_of["cycle_norm"]] = readings.field("cycle_norm").to_numpy()[
                places
            ]
        for sensor, values in measured.items():
            history = [values.take(rows, mode="wrap") for rows in earlier]
            for suffix, feature in _sensor_features(history, positions[places], spec):
                matrix[row_of[sensor + suffix]] = feature
        if len(row_of) < len(columns):
            matrix = matrix[[row_of[name] for name in columns]]
        yield matrix, places


def _sensor_features(
    history: Sequence[np.ndarray], positions: np.ndarray, spec: FeatureSpec
) -> Iterator[tuple[str, np.ndarray]]:
    current = history[0]
    gaps = [earlier - current for earlier in history[1:]]
    sizes = {*spec.rolling_windows, spec.trend_window}
    sums = {size: _sum_terms(gaps[: size - 1]) for size in sizes}
    full = positions.min() >= max(sizes)
    lengths = {
        size: float(size) if full else np.minimum(positions, float(size))
        for size in sizes
    }
    yield "", current
    yield "_delta", current - history[1]
    for lag in spec.lags:
        yield f"_lag_{lag}", history[lag]
    for size in spec.rolling_windows:
        n, summed = lengths[size], sums[size]
        squares = _sum_terms([gap * gap for gap in gaps[: size - 1]])
        yield f"_rmean_{size}", current + summed / n
        yield f"_rstd_{size}", np.sqrt(
            (squares - summed * summed / n) / np.maximum(n - 1, 1)
        )
    n = lengths[spec.trend_window]
    summed = sums[spec.trend_window]
    moment = _sum_terms(
        [rows * gap for rows, gap in enumerate(gaps[: spec.trend_window - 1], start=1)]
    )
    yield "_trend", ((n - 1) * 0.5 * summed - moment) / np.maximum(
        n * (n * n - 1) / 12, 0.5
    )


def _sum_terms(terms: Sequence[np.ndarray]) -> np.ndarray | float:
    """Adds in the order of `numbers.total`."""
    if len(terms) <= 1:
        return terms[0] if terms else 0.0
    middle = len(terms) // 2
    return _sum_terms(terms[:middle]) + _sum_terms(terms[middle:])
