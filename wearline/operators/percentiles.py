"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wearline.frames import aggregate
from wearline.functions.numbers import double
from wearline.operators.series import SeriesLayout


def exact_percentiles(
    rows: DataFrame,
    layout: SeriesLayout,
    fractions: Mapping[str, float],
    /,
    **aggregates: str,
) -> DataFrame:
    """Compute `aggregates` and percentiles of the first sort column for each series of `layout`.

    Percentiles are linearly interpolated between the two closest ranks. The built-in `percentile`
    holds a group's values in one task's memory; this function ranks them in segments instead.
    """
    value_col = layout.order[0]

    def percentile_expr(fraction: float) -> str:
        position = f"({double(fraction)} * (_rank_total - 1))"
        lower = f"max(if(_rank - 1 = floor({position}), {value_col}, NULL))"
        upper = f"max(if(_rank - 1 = ceil({position}), {value_col}, NULL))"
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    percentiles = {
        name: percentile_expr(fraction) for name, fraction in fractions.items()
    }
    ranked_df = layout.with_running_sums(rows, _rank="1")
    return aggregate(ranked_df, layout.keys, **aggregates, **percentiles)
