"""Train/validation split, grouped by engine."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from wearline.frames import aggregate, extend, project
from wearline.operators.series import SeriesLayout


class SplitError(ValueError):
    """The training and validation sets overlap or do not add up to the full dataset."""


def assign_split(
    engines: DataFrame, validation_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a `split` column (`train` or `val`) to a table with one row per engine.

    The engines with the lowest seeded hashes, at least one, form the validation set. The assignment
    depends only on the ids and the seed, so it is reproducible on any cluster.
    """
    fraction = Fraction(validation_fraction).limit_denominator(1_000_000)
    hashed = extend(engines, _ticket=f"xxhash64({seed}L, engine_id)")
    layout = SeriesLayout.fit(hashed, [], ["_ticket", "engine_id"])
    val_count = (
        f"greatest(1, _place_total * {fraction.numerator} DIV {fraction.denominator})"
    )
    return project(
        layout.with_running_sums(hashed, _place="1"),
        *engines.columns,
        split=f"if(_place <= {val_count}, 'val', 'train')",
    )


def filter_by_split(
    rows: DataFrame, split: DataFrame, subset: str, layout: SeriesLayout
) -> DataFrame:
    """Return the rows of the validation engines (`val`) or of all other engines (`train`)."""
    val_engine_ids = split.filter("split = 'val'").select("engine_id")
    return layout.attach(
        rows, val_engine_ids, {"val": "left_semi", "train": "left_anti"}[subset]
    )


def check_split(dataset: DataFrame, train: DataFrame, val: DataFrame) -> None:
    """Raise `SplitError` unless every engine has all its rows in exactly one of the two sets."""
    tagged = (
        project(dataset, "engine_id", part="'whole'")
        .unionByName(project(train, "engine_id", part="'train'"))
        .unionByName(project(val, "engine_id", part="'val'"))
    )
    counts = {part: f"count_if(part = '{part}')" for part in ("whole", "train", "val")}
    violations = aggregate(
        aggregate(tagged, ["engine_id"], **counts),
        [],
        on_both_sides="count_if(train > 0 AND val > 0)",
        incomplete="count_if(train + val <> whole)",
    ).first()
    if violations.on_both_sides or violations.incomplete:
        raise SplitError(
            f"{violations.on_both_sides} engines are on both sides, "
            f"and the rows of {violations.incomplete} do not add up"
        )
