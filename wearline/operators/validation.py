"""Schema validation for raw readings and feature tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wearline.config import MEASUREMENTS
from wearline.frames import aggregate, pad_empty_groups, project
from wearline.functions.numbers import INFINITY
from wearline.operators.cleaning import READING_KEY


class SchemaError(ValueError):
    """The data does not conform to its declared schema."""


class Rule(NamedTuple):
    column: str
    name: str
    broken_if: str


def _key_rules(column: str) -> list[Rule]:
    return [
        Rule(column, "missing", f"{column} IS NULL"),
        Rule(column, "not_positive", f"{column} <= 0"),
    ]


def _measurement_rules(column: str) -> list[Rule]:
    return [
        Rule(column, "missing", f"{column} IS NULL OR isnan({column})"),
        Rule(column, "infinite", f"abs({column}) = {INFINITY}"),
    ]


KEY_RULES = [rule for column in READING_KEY for rule in _key_rules(column)]
FEATURE_RULES = KEY_RULES + [
    Rule("rul", "missing", "rul IS NULL"),
    Rule("rul", "negative", "rul < 0"),
]


def require_columns(rows: DataFrame, columns: Sequence[str]) -> None:
    missing = sorted(set(columns) - set(rows.columns))
    if missing:
        raise SchemaError(f"Required columns are absent: {', '.join(missing)}")


def cast_readings(
    raw: DataFrame, measurements: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Cast readings to their declared types. Failed casts give null; extra columns pass through."""
    types = dict.fromkeys(READING_KEY, "bigint") | dict.fromkeys(measurements, "double")
    require_columns(raw, list(types))
    casts = {
        name: f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in types.items()
    }
    return raw.selectExpr(*(casts.get(name, f"`{name}`") for name in raw.columns))


def count_violations(
    rows: DataFrame, rules: Sequence[Rule], id_column: str
) -> DataFrame:
    """Return each rule's violation count and lowest violating `id_column`, in a single pass."""
    rule_structs = ", ".join(
        f"""struct('{rule.column}' AS column_name, '{rule.name}' AS rule,
            count_if({rule.broken_if}) AS violations,
            min(if({rule.broken_if}, {id_column}, NULL)) AS first_{id_column})"""
        for rule in rules
    )
    counts = aggregate(
        rows, [], tallies=f"array({rule_structs})", rows_checked="count(*)"
    )
    return counts.selectExpr("inline(tallies)", "rows_checked")


def fail_on_violations(violations: DataFrame) -> None:
    """Raise `SchemaError` if the output of `count_violations` reports any violations."""
    failed_rules = violations.filter("violations > 0").collect()
    if failed_rules:
        details = "; ".join(
            f"{row.column_name} {row.rule}: {row.violations}" for row in failed_rules
        )
        raise SchemaError(f"Rows break the schema ({details})")


def raw_violations(
    raw: DataFrame,
    strict: bool = False,
    id_column: str = "reading_id",
    measurements: Sequence[str] = MEASUREMENTS,
) -> DataFrame:
    """Count schema violations in raw readings. If `strict`, any violation raises `SchemaError`."""
    rules = KEY_RULES + [
        rule for column in measurements for rule in _measurement_rules(column)
    ]
    violations = count_violations(cast_readings(raw, measurements), rules, id_column)
    if strict:
        fail_on_violations(violations)
    return violations


def feature_violations(table: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    """Count feature schema violations. Column or type mismatches raise `SchemaError`."""
    non_feature_columns = [*READING_KEY, "rul"]
    require_columns(table, [*non_feature_columns, *feature_columns])
    types = dict(table.dtypes)
    if unexpected := sorted(types.keys() - {*non_feature_columns, *feature_columns}):
        raise SchemaError(
            f"Columns are not in the feature list: {', '.join(unexpected)}"
        )
    if non_float := [
        name for name in feature_columns if types[name] not in ("double", "float")
    ]:
        raise SchemaError(f"Features are not floating point: {', '.join(non_float)}")
    return count_violations(table, FEATURE_RULES, "engine_id")


def profile_features(table: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    """Return row and null counts, min, max and mean per feature, even for an empty table."""
    unpivoted = table.selectExpr(
        f"posexplode(array({', '.join(feature_columns)})) AS (index, cell)"
    )
    unpivoted = project(unpivoted, "index", value="nanvl(cell, NULL)", stored="true")
    indexes = [{"index": index} for index in range(len(feature_columns))]
    profile = aggregate(
        pad_empty_groups(unpivoted, "index int", indexes),
        ["index"],
        feature=f"array({', '.join(map(repr, feature_columns))})[index]",
        feature_no="index + 1L",
        row_count="count(stored)",
        null_count="count(stored) - count(value)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="avg(value)",
    )
    return profile.drop("index")
