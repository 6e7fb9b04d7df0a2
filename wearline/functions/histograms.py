"""Cumulative latency histograms and quantile estimates for dashboards."""

from __future__ import annotations

import math
from collections.abc import Sequence

from wearline.functions.numbers import INFINITY, double

# Upper bounds of the latency buckets, in seconds.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)


def bucket_counts(value: str, bounds: Sequence[float]) -> dict[str, str]:
    """Build cumulative counts `bucket_0`, `bucket_1`, ...: one per bound, then one for +Inf."""
    return {
        f"bucket_{index}": f"count_if({value} <= {double(bound)})"
        for index, bound in enumerate((*bounds, math.inf))
    }


def buckets(bounds: Sequence[float]) -> str:
    """Combine the `bucket_counts` columns into an ascending array of (bound, reached, label)."""
    labels = {bound: repr(float(bound)) for bound in bounds} | {math.inf: "+Inf"}
    entries = (
        f"struct({double(bound)} AS bound, bucket_{index} AS reached, '{label}' AS label)"
        for index, (bound, label) in enumerate(labels.items())
    )
    return f"array({', '.join(entries)})"


def bucket_quantile(histogram: str, quantile: float) -> str:
    """Estimate a quantile by linear interpolation within the first bucket that reaches its rank.

    `histogram` is an ascending array of (bound, reached), where `reached` is the cumulative count.
    It must end with a +Inf bucket whose count is nonzero. A quantile above the last finite bound
    is clamped to that bound.
    """
    rank = f"({double(quantile)} * element_at({histogram}, -1).reached)"
    index = (
        f"int(array_position(transform({histogram}, b -> b.reached >= {rank}), true))"
    )
    bucket = f"get({histogram}, {index} - 1)"
    lower_bound = f"coalesce(get({histogram}, {index} - 2).bound, 0D)"
    prev_count = f"coalesce(get({histogram}, {index} - 2).reached, 0)"
    offset = f"({bucket}.bound - {lower_bound}) * ({rank} - {prev_count}) / ({bucket}.reached - {prev_count})"
    return f"{lower_bound} + if({bucket}.bound = {INFINITY}, 0D, {offset})"
