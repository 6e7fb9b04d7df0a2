"""Column names, constants and settings shared by the jobs."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from pathlib import Path

OPERATING_SETTINGS = ("op1", "op2", "op3")
SENSORS = tuple(f"s{number}" for number in range(1, 22))
MEASUREMENTS = OPERATING_SETTINGS + SENSORS

# Sensors that drift as the engine degrades. The other seven are nearly constant.
MODEL_SENSORS = tuple("s2 s3 s4 s7 s8 s9 s11 s12 s13 s14 s15 s17 s20 s21".split())

# Remaining useful life (RUL) is measured in cycles. Degradation is not observable above the cap,
# and readings within the horizon get a positive failure label.
RUL_CAP = 125
FAILURE_HORIZON = 30

# Window size of the rolling standard deviation used to normalize forecast residuals.
RESIDUAL_WINDOW = 10

# Default number of readings in a scoring window, and the maximum allowed per request.
SCORING_WINDOW = 30
MAX_POSTED_READINGS = 50

STAGES = ("healthy", "mid", "critical")
TASKS = ("forecast", "failure")

# Sensors have a fixed resolution, so their values, lags, means and deltas have low cardinality.
# Rolling standard deviations and trends rarely repeat.
HIGH_CARDINALITY_PATTERN = re.compile(r".+_(rstd_\d+|trend)")


@dataclass(frozen=True)
class FeatureSpec:
    """Specification of a fleet's input columns and the features and labels derived from them.

    `measurements` are the fields after engine ID and cycle in a text line. Lags and windows are
    measured in rows, not cycles.
    """

    sensors: tuple[str, ...] = MODEL_SENSORS
    lags: tuple[int, ...] = (1, 3, 5, 10)
    rolling_windows: tuple[int, ...] = (5, 10)
    trend_window: int = 10
    measurements: tuple[str, ...] = MEASUREMENTS
    rul_cap: int = RUL_CAP
    failure_horizon: int = FAILURE_HORIZON

    @classmethod
    def from_dict(cls, values: dict) -> FeatureSpec:
        spec = cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in values.items()}
        )
        if not set(spec.sensors) <= set(spec.measurements):
            raise ValueError("The model sensors must be among the measurements")
        if spec.failure_horizon >= spec.rul_cap:
            raise ValueError(
                "The failure horizon must be below the cap on remaining life"
            )
        return spec

    @property
    def warm_up(self) -> int:
        """Number of leading rows per series that yield no feature row because a lag is missing."""
        return max(self.lags)

    @property
    def look_back(self) -> int:
        """Maximum number of preceding rows that a feature depends on."""
        return max(
            *self.lags,
            *(size - 1 for size in (*self.rolling_windows, self.trend_window)),
        )

    @property
    def lag_kinds(self) -> list[str]:
        return [f"lag_{lag}" for lag in self.lags]

    @property
    def rolling_kinds(self) -> list[str]:
        return [
            f"{stat}_{size}"
            for size in self.rolling_windows
            for stat in ("rmean", "rstd")
        ]

    def columns_of(self, *kinds: str) -> list[str]:
        """Return the column names for the given feature kinds, ordered by sensor."""
        return [f"{sensor}_{kind}" for sensor in self.sensors for kind in kinds]

    def columns(self, cycle_norm: bool = True) -> list[str]:
        """Return all feature column names in model input order."""
        return [
            *(["cycle_norm"] if cycle_norm else []),
            *self.sensors,
            *self.columns_of(*self.lag_kinds),
            *self.columns_of(*self.rolling_kinds),
            *self.columns_of("delta"),
            *self.columns_of("trend"),
        ]

    def families(self) -> dict[str, list[str]]:
        """Group the per-sensor feature columns by kind, with one column per sensor in each."""
        kinds = [*self.lag_kinds, *self.rolling_kinds, "delta", "trend"]
        return {"sensor_values": list(self.sensors)} | {
            k: self.columns_of(k) for k in kinds
        }


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. Each round fits one tree to the updated gradient."""

    round_limit: int = 150
    patience: int = 50
    learning_rate: float = 0.05
    max_depth: int = 4
    min_leaf_rows: int = 20
    feature_share_per_split: float = 0.3
    positive_weight: float = 3.0
    seed: int = 42


@dataclass(frozen=True)
class Thresholds:
    """Score thresholds for medium and high anomalies. Defaults apply until they are learned."""

    warning: float = 2.0
    critical: float = 3.0
    mean: float | None = None
    std: float | None = None

    @property
    def scale(self) -> float:
        """Divisor that normalizes volatility into an anomaly score."""
        return self.std or 1.0


@dataclass(frozen=True)
class TrainingSettings:
    """Configuration for a training run.

    `cycle_norm` is the elapsed fraction of an engine's lifetime. It is only known after failure,
    so models intended for in-service engines should be trained without it.
    """

    features: FeatureSpec = FeatureSpec()
    boosting: BoostingSettings = BoostingSettings()
    use_cycle_norm: bool = True
    validation_share: float = 0.2
    split_seed: int = 42
    residual_window: int = RESIDUAL_WINDOW
    default_thresholds: Thresholds = Thresholds()

    @classmethod
    def from_dict(cls, values: dict) -> TrainingSettings:
        nested = {
            "features": FeatureSpec.from_dict(values.get("features", {})),
            "boosting": BoostingSettings(**values.get("boosting", {})),
            "default_thresholds": Thresholds(**values.get("default_thresholds", {})),
        }
        return cls(**(values | nested))

    @classmethod
    def from_file(cls, path: str | Path) -> TrainingSettings:
        """Load settings from a JSON file, using defaults for omitted values."""
        return cls.from_dict(json.loads(Path(path).read_text()))

    @property
    def feature_columns(self) -> list[str]:
        return self.features.columns(self.use_cycle_norm)
