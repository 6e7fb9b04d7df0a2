"""Helpers for passing input columns through an operator, regardless of their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

_PASSTHROUGH_PREFIX = "shelved_"


def utf8_or_empty(column: str) -> str:
    """Return SQL that coerces a string column to valid UTF-8 and null to an empty string."""
    return f"coalesce(make_valid_utf8({column}), '')"


TEXT = utf8_or_empty("text")
DOC_ID = "CAST(doc_id AS bigint)"


def _passthrough_column(name: str) -> Column:
    """Hex-encode the column name, as Spark's Python operators mishandle characters like dots."""
    return col("`" + name.replace("`", "``") + "`").alias(
        _PASSTHROUGH_PREFIX + name.encode().hex()
    )


def stash_columns(df: DataFrame, /, *exclude: str, **exprs: str) -> DataFrame:
    """Drop `exclude`, give the other columns safe passthrough names, and add the SQL `exprs`."""
    passthrough = [
        _passthrough_column(name) for name in df.columns if name not in exclude
    ]
    return df.select(
        *passthrough, *(expr(sql).alias(name) for name, sql in exprs.items())
    )


def get_passthrough_names(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith(_PASSTHROUGH_PREFIX)]


def restore_columns(df: DataFrame, /, *result_cols: str) -> DataFrame:
    """Restore passthrough column names and append `result_cols`, replacing same-named columns."""
    names = {
        alias: bytes.fromhex(alias[len(_PASSTHROUGH_PREFIX) :]).decode()
        for alias in get_passthrough_names(df)
    }
    restored = [
        col(alias).alias(name)
        for alias, name in names.items()
        if name.lower() not in result_cols
    ]
    return df.select(*restored, *result_cols)
