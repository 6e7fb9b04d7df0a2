"""DataFrame helpers shared by all layers."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{sql} AS `{name}`" for name, sql in expressions.items()]


def project(rows: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select the `kept` columns followed by named SQL expressions."""
    return rows.selectExpr(*kept, *_alias_expressions(expressions))


def extend(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Append named SQL expressions as new columns."""
    return project(rows, "*", **expressions)


def aggregate(
    rows: DataFrame, keys: Sequence[str | Column], /, **expressions: str
) -> DataFrame:
    """Compute named SQL aggregates grouped by `keys`, or globally if `keys` is empty."""
    return rows.groupBy(*keys).agg(*map(expr, _alias_expressions(expressions)))


def extend_without_inlining(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Like `extend`, for expensive expressions referenced by downstream filters.

    Catalyst inlines a projected expression into every predicate it pushes down. It cannot push
    these through a generator, so a single-element generator ensures one evaluation per row.
    """
    return rows.selectExpr(
        "*", f"inline(array(struct({', '.join(_alias_expressions(expressions))})))"
    )


def latest_per_key(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest `version` for each key.

    Uses an aggregate so that duplicate keys are combined map-side, before the shuffle.
    """
    columns = rows.columns
    value_columns = ", ".join(name for name in columns if name not in keys)
    latest_df = aggregate(
        rows, keys, _latest=f"max_by(struct({value_columns}), {version})"
    )
    return latest_df.selectExpr(
        *(name if name in keys else f"_latest.{name}" for name in columns)
    )


def collect_single_row(rows: DataFrame, *columns: str) -> dict:
    """Collect the single row of a global aggregate as a dict, optionally limited to `columns`."""
    return (rows.select(*columns) if columns else rows).first().asDict()


def build_range_predicate(rows: DataFrame, column: str, num_buckets: int = 32) -> str:
    """Build a SQL predicate that covers every non-null value of an integer column in `rows`.

    Applied to another table, it lets Parquet skip files and row groups that cannot match `rows`.
    The value range is split into about `num_buckets` buckets, each contributing its own min/max
    range, so a single old ID among recent ones does not force a scan of everything in between.
    """
    bounds = {"least": f"min({column})", "greatest": f"max({column})"}
    min_value, max_value = aggregate(rows, [], **bounds).first()
    if min_value is None:
        return "false"
    bucket = expr(f"{column} div {(max_value - min_value) // num_buckets + 1}")
    ranges = aggregate(
        rows.filter(f"{column} IS NOT NULL"), [bucket], **bounds
    ).collect()
    predicates = (
        f"{column} BETWEEN {row.least} AND {row.greatest}" for row in sorted(ranges)
    )
    return f"({' OR '.join(predicates)})"


def literal_frame(
    spark: SparkSession, schema: str, records: Sequence[dict] = ()
) -> DataFrame:
    """Build a small DataFrame in the JVM from literal records, such as report labels."""
    parsed = from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    df = spark.range(0, 1, 1, 1).select(inline(parsed))
    return df if records else df.limit(0)


def pad_empty_groups(rows: DataFrame, schema: str, groups: Sequence[dict]) -> DataFrame:
    """Add one otherwise null row per group, so that an aggregate also reports empty groups."""
    padding_df = literal_frame(rows.sparkSession, schema, groups)
    return rows.unionByName(padding_df, allowMissingColumns=True)


def schema_ddl(rows: DataFrame) -> str:
    """Return the schema of `rows` as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)
