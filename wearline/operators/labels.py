"""Remaining useful life (RUL) labels for failed engines and engines with a known final RUL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wearline.config import FAILURE_HORIZON, RUL_CAP
from wearline.frames import extend
from wearline.functions.readings import capped_rul, failure_label
from wearline.operators.series import SeriesLayout


def add_life_columns(readings: DataFrame, window: str, cap: int = RUL_CAP) -> DataFrame:
    """Add `rul` and `cycle_norm`, using the maximum cycle in `window` as the end of life."""
    unbounded_window = (
        f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return add_labels_from_last_cycle(
        readings, f"max(cycle) OVER ({unbounded_window})", cap
    )


def add_labels_from_last_cycle(
    readings: DataFrame, last_cycle: str, cap: int = RUL_CAP
) -> DataFrame:
    """Add `rul` and `cycle_norm`, using the SQL expression `last_cycle` as the end of life."""
    return extend(
        extend(readings, _life=last_cycle),
        rul=capped_rul("_life - cycle", cap),
        cycle_norm="cycle / if(_life = 0, 1, _life)",
    ).drop("_life")


def label_failed_engines(
    clean_df: DataFrame, layout: SeriesLayout, cap: int = RUL_CAP
) -> DataFrame:
    """Add `rul`, `cycle_norm` and `failure` to the readings of engines that ran to failure."""
    context_df = layout.with_context(clean_df, depth=0, with_last=True)
    labelled_df = layout.own_rows(add_life_columns(context_df, layout.window, cap))
    return extend(labelled_df, failure=failure_label("rul"))


def label_test_engines(
    clean_df: DataFrame,
    final_rul_df: DataFrame,
    layout: SeriesLayout,
    cap: int = RUL_CAP,
    horizon: int = FAILURE_HORIZON,
) -> DataFrame:
    """Add `cycles_left_at_end`, `rul` and `failure` to series that stop before failure.

    All three are null for an engine that is not in `final_rul_df`.
    """
    context_df = layout.with_context(clean_df, depth=0, with_last=True)
    cycles_df = add_life_columns(context_df, layout.window, cap).withColumnRenamed(
        "rul", "_until_end"
    )
    joined_df = layout.own_rows(layout.attach(cycles_df, final_rul_df, "left"))
    labelled_df = extend(
        joined_df, rul=capped_rul("cycles_left_at_end + _until_end", cap)
    )
    return extend(labelled_df, failure=failure_label("rul", horizon)).drop(
        "_until_end", "cycle_norm"
    )
