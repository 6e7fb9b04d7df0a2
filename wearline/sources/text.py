"""Read headerless text files into DataFrames with one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.frames import project
from wearline.operators.series import SeriesLayout
from wearline.session import checkpointed

LINE_POSITION_TYPE = "struct<file string, block bigint, line bigint>"


def _load_lines(reader, path: str) -> DataFrame:
    # Split on line feeds only, so a stray carriage return is treated as whitespace.
    text_df = reader.schema("line string").option("lineSep", "\n").text(path)
    return project(
        text_df,
        "line",
        file_name="_metadata.file_path",
        block="_metadata.file_block_start",
    )


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a `line_id` that sorts by file and line order. Call this directly after reading.

    The ID is a struct of the file path, the block offset and a counter that increases within the
    block, so files of any size can be read in parallel without a separate numbering pass.
    """
    position_expr = (
        "struct(file_name AS file, block, monotonically_increasing_id() AS line)"
    )
    return lines.selectExpr(f"{position_expr} AS line_id", "file_name", "line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob into `line_id`, `file_name` and `line` columns."""
    return with_line_ids(_load_lines(spark.read, path))


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines as files arrive in a folder. Micro-batches can be passed to `with_line_ids`."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load_lines(reader, path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file keyed by line number into `line_no` (1-based) and `line` columns."""
    positioned_df = project(
        read_lines(spark, path), "line", block="line_id.block", row="line_id.line"
    )
    lines = checkpointed(positioned_df)
    layout = SeriesLayout.fit(lines, [], ["block", "row"])
    return layout.with_running_sums(lines, line_no="1").select("line_no", "line")
