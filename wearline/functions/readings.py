"""SQL expressions for validating readings and deriving remaining useful life (RUL) labels."""

from __future__ import annotations

from collections.abc import Sequence

from wearline.config import FAILURE_HORIZON, MEASUREMENTS, RUL_CAP
from wearline.functions.numbers import all_finite


def is_positive(key: str) -> str:
    """Build a null-safe predicate that is true if `key` is greater than 0, otherwise false."""
    return f"coalesce({key} > 0, false)"


def is_valid_reading(
    prefix: str = "", measurements: Sequence[str] = MEASUREMENTS
) -> str:
    """Test for a positive cycle and finite measurements. Invalid readings give false or null.

    Use `prefix` to reference struct fields, e.g. `"r."`.
    """
    return f"({prefix}cycle > 0 AND {all_finite([prefix + name for name in measurements])})"


def capped_rul(remaining_cycles: str, cap: int = RUL_CAP) -> str:
    """Cap the remaining useful life for use as a label; null if it is unknown."""
    return f"if({remaining_cycles} > {cap}, {cap}L, {remaining_cycles})"


def failure_label(rul: str, horizon: int = FAILURE_HORIZON) -> str:
    return f"int({rul} <= {horizon})"
