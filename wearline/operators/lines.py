"""Parsers for the text formats: run-to-failure readings and final remaining useful life (RUL)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wearline.config import MEASUREMENTS
from wearline.frames import extend, extend_without_inlining, project
from wearline.functions.numbers import finite
from wearline.functions.readings import is_positive

# In Java regexes \s and \d are ASCII only. Possessive quantifiers avoid backtracking on bad input.
_DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_INTEGER_KEYS_PATTERN = r"^\s*+\d++\s++\d++\s"
_FINAL_RUL_PATTERN = r"^\s*(\d{1,9})\s*\z"


def parse_lines(
    lines: DataFrame, measurements: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Split each `line` on ASCII whitespace into engine, cycle and measurements.

    Adds `field_count`, `engine_id`, `cycle`, `numbers` and a rejection `reason`. For valid lines,
    `reason` is null and `line` is set to null because the raw text is no longer needed.
    """
    measurements_pattern = (
        rf"^\s*+\S++\s++\S++(?:\s++{_DECIMAL_PATTERN}){{{len(measurements)}}}\s*+\z"
    )
    fields_df = extend(lines, fields=r"regexp_extract_all(line, r'\S+', 0)")
    typed_df = extend_without_inlining(
        fields_df,
        field_count="bigint(coalesce(array_size(fields), 0))",
        engine_id="try_cast(get(fields, 0) AS bigint)",
        cycle="try_cast(get(fields, 1) AS bigint)",
        numbers=f"""CASE WHEN line RLIKE r'{measurements_pattern}'
            THEN cast(slice(fields, 3, {len(measurements)}) AS array<double>) END""",
    )
    has_valid_keys = f"line RLIKE r'{_INTEGER_KEYS_PATTERN}' AND {is_positive('engine_id')} AND {is_positive('cycle')}"
    validated_df = extend(
        typed_df.drop("fields"),
        reason=f"""CASE
            WHEN field_count = 0 THEN 'blank'
            WHEN field_count <> {2 + len(measurements)} THEN 'field_count'
            WHEN NOT ({has_valid_keys}) THEN 'bad_key'
            WHEN {finite("array_min(numbers)")} AND {finite("array_max(numbers)")} THEN NULL
            ELSE 'bad_number' END""",
    )
    return validated_df.withColumn("line", expr("if(reason IS NULL, NULL, line)"))


def select_valid_lines(
    parsed_df: DataFrame, measurements: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Return valid lines as typed readings, with their `line_id` and `file_name`."""
    value_exprs = {
        name: f"get(numbers, {index})" for index, name in enumerate(measurements)
    }
    columns = ["line_id", "file_name", "engine_id", "cycle"]
    return project(parsed_df.filter("reason IS NULL"), *columns, **value_exprs)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text, field count and rejection reason."""
    columns = ["line_id", "file_name", "field_count", "reason", "line"]
    return parsed_df.filter("reason IS NOT NULL").select(*columns)


def final_lives(numbered_lines: DataFrame) -> DataFrame:
    """Parse `cycles_left_at_end` per engine, skipping malformed lines. Line n maps to engine n."""
    return project(
        numbered_lines.filter(f"line RLIKE r'{_FINAL_RUL_PATTERN}'"),
        engine_id="line_no",
        cycles_left_at_end=f"bigint(regexp_extract(line, r'{_FINAL_RUL_PATTERN}', 1))",
    )
